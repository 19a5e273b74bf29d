"""Detect duplicate film listings: same year, and normalized names within edit distance 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import to_stored_rating
from reelrank.functions.text import fold
from reelrank.operators.components import connected_components
from reelrank.operators.keyed import first_per_key
from reelrank.operators.ordered import top_n
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import (
    get_listable_movies,
    explode_genres,
    rank_order,
    split_year,
)
from reelrank.plans.staging import read_staged_movies
from reelrank.plans.votes import (
    merge_totals,
    mean_of_totals,
    read_ratings,
    compute_vote_totals,
)
from reelrank.session import get_shuffle_partitions
from reelrank.workspace import checkpointed

_NAME_KEY = ["year", "name"]
_LISTINGS_PER_CHUNK = 500


def normalize_listing_names(movies: DataFrame) -> DataFrame:
    """Return (movie_id, year, name), normalizing titles and moving trailing articles in front."""
    name = F.regexp_replace(fold("title"), r"(?s)\A(.*), (THE|AN|A)\z", "$2 $1").alias(
        "name"
    )
    return (
        split_year(movies).select("movie_id", "year", name).filter(F.col("name") != "")
    )


def deduplicate_names(listings: DataFrame) -> DataFrame:
    """Return one row per (year, name), with ``n_listings`` and the lowest id as ``name_id``."""
    return listings.groupBy(*_NAME_KEY).agg(
        F.min("movie_id").alias("name_id"), F.count("*").alias("n_listings")
    )


def find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return the id pairs (name_a, name_b) of same-year names at edit distance exactly 1.

    Uses symmetric deletion: each name is hashed in full and once with each character deleted. Two
    names differ by a substitution if they match after deleting the same position, and by an
    insertion if one in full matches a deletion variant of the other. Only near matches therefore
    join, no matter how many names share a prefix or suffix.
    """
    name, deleted_pos = F.col("name"), F.col("gap")
    variant = F.concat(F.left(name, deleted_pos - 1), F.substr(name, deleted_pos + 1))
    variants = (
        names.repartition(get_shuffle_partitions(names.sparkSession), "name_id")
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select(F.xxhash64("year", variant), "gap", "name_id")
    )
    deleted_pos_a = F.col("gap_a")
    deleted_pos_b = F.col("gap_b")
    is_substitution = (deleted_pos_a == deleted_pos_b) & (
        F.col("name_a") < F.col("name_b")
    )
    is_insertion = (deleted_pos_a == 0) & (deleted_pos_b > 0)
    candidates = (
        variants.toDF("variant", "gap_a", "name_a")
        .join(variants.toDF("variant", "gap_b", "name_b").hint("merge"), "variant")
        .filter(is_substitution | is_insertion)
        .select("name_a", "name_b")
        .distinct()
    )
    # Verify candidates against the actual names to rule out hash collisions.
    name_lookup = names.select("name_id", F.struct(*_NAME_KEY))
    is_single_edit = F.levenshtein("a.name", "b.name", 1) == 1
    return (
        candidates.join(name_lookup.toDF("name_a", "a"), "name_a")
        .join(name_lookup.toDF("name_b", "b"), "name_b")
        .filter((F.col("a.year") == F.col("b.year")) & is_single_edit)
        .select("name_a", "name_b")
    )


def find_duplicate_pairs(movies: DataFrame) -> DataFrame:
    """Return all pairs of same-year listings whose names are within edit distance 1.

    Names are deduplicated before comparison, and only matches are expanded into listing pairs. The
    expansion is chunked to avoid skew, spreading the pairs of a frequent name across tasks.
    """
    listings = checkpointed(normalize_listing_names(movies))
    names = checkpointed(deduplicate_names(listings))
    n_chunks = F.ceil(F.col("n_listings") / _LISTINGS_PER_CHUNK).alias("n_chunks")
    self_pairs = names.filter(F.col("n_listings") > 1).select("name_id", "name_id")
    name_pairs = checkpointed(find_similar_name_pairs(names).union(self_pairs))
    matched_ids = name_pairs.select(
        F.explode(F.array("name_a", "name_b")).alias("name_id")
    )
    names = checkpointed(
        names.join(matched_ids, "name_id", "left_semi").select("*", n_chunks)
    )

    chunks = (
        lookup_join(listings, names, _NAME_KEY)
        .groupBy("name_id", F.pmod(F.xxhash64("movie_id"), "n_chunks"), "year")
        .agg(F.collect_list("movie_id"))
    )
    chunk_ids = names.select(
        "name_id", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )
    pairs = (
        name_pairs.join(chunk_ids.toDF("name_a", "chunk_a"), "name_a")
        .join(chunk_ids.toDF("name_b", "chunk_b"), "name_b")
        .join(chunks.toDF("name_a", "chunk_a", "year", "ids_a"), ["name_a", "chunk_a"])
        .join(
            chunks.toDF("name_b", "chunk_b", "year", "ids_b"),
            ["name_b", "chunk_b", "year"],
        )
        .repartition(
            get_shuffle_partitions(movies.sparkSession), "name_a", "chunk_a", "chunk_b"
        )
        .withColumn("a", F.explode("ids_a"))
        .withColumn("b", F.explode("ids_b"))
    )
    names_differ = F.col("name_a") != F.col("name_b")
    return pairs.filter(names_differ | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("movie_id_a"),
        F.greatest("a", "b").alias("movie_id_b"),
        "year",
        names_differ.cast("int").alias("distance"),
    )


def group_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Return (movie_id, group_id), grouping duplicates by connected components of similar names.

    The graph's nodes are distinct names, which avoids pairing listings that share a name.
    """
    listings = checkpointed(normalize_listing_names(movies))
    names = checkpointed(deduplicate_names(listings))
    components = connected_components(find_similar_name_pairs(names)).withColumnRenamed(
        "node", "name_id"
    )
    name_groups = (
        names.join(components, "name_id", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_listings") > 1))
        .select(*_NAME_KEY, F.coalesce("component", "name_id").alias("group_id"))
    )
    return lookup_join(listings, name_groups, _NAME_KEY).select("movie_id", "group_id")


def aggregate_group_votes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each duplicate listing with its group's size, vote count and mean rating."""
    members = group_duplicate_listings(movies)
    group_stats = (
        members.join(compute_vote_totals(ratings, "movie_id"), "movie_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_listings"),
            F.zeroifnull(F.sum("n_votes")).alias("pooled_votes"),
            (F.sum("rating_sum") / F.sum("n_votes")).alias("pooled_rating"),
        )
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        "movie_id", *group_stats.columns
    )


def rank_merged_listings(movies: DataFrame, ratings: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` films per genre, treating each duplicate group as a single film."""
    groups = checkpointed(group_duplicate_listings(movies))

    def with_film_id(df: DataFrame) -> DataFrame:
        film_id = F.coalesce("group_id", "movie_id")
        return df.join(groups, "movie_id", "left").withColumn("film_id", film_id)

    totals = merge_totals(
        with_film_id(compute_vote_totals(ratings, "movie_id")), "film_id"
    )
    listings = explode_genres(with_film_id(get_listable_movies(movies)))
    deduped = first_per_key(listings, ["genre_key", "film_id"], ["movie_id"])
    scored = deduped.join(totals, "film_id").withColumn(
        "rating", to_stored_rating(mean_of_totals())
    )
    ranked = top_n(scored, ["genre_key"], rank_order(), n)
    return ranked.select(
        "genre_key", "place", "movie_id", "title", "year", "n_votes", "rating"
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films listed under two ids, which splits their votes and can rank them twice.

    Two listings match if they have the same year and their names are equal (``distance`` 0) or one
    edit apart (``distance`` 1). Matching ignores case, accents and article position.

    Returns (movie_id_a, movie_id_b, year, distance).
    """
    return find_duplicate_pairs(read_staged_movies(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings by transitive name matches and aggregate their votes.

    The group id is the lowest movie id in the group. Movies without duplicates are excluded.

    Returns (movie_id, group_id, n_listings, pooled_votes, pooled_rating).
    """
    return aggregate_group_votes(
        read_staged_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def merged_listing_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank films with duplicate listings merged, so each appears at most once per genre.

    A film's rating aggregates the votes of all its listings. It is ranked in every genre that any
    of its listings has, represented by the listing with the lowest id in that genre.

    Returns (genre_key, place, movie_id, title, year, n_votes, rating).
    """
    return rank_merged_listings(
        read_staged_movies(spark, data_dir), read_ratings(spark, data_dir), n
    )
