"""Genre reports: monthly trends, co-occurrence and title search facets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import decade_of, month_index, utc_month
from reelrank.plans.catalog import (
    explode_genres,
    read_catalog_movies,
    read_listable_movies,
)
from reelrank.plans.search import Search, filter_catalog
from reelrank.plans.votes import (
    merge_totals,
    mean_of_totals,
    read_ratings,
    compute_vote_totals,
)
from reelrank.workspace import checkpointed


def count_facets(movies: DataFrame) -> DataFrame:
    """Count catalog ``movies`` by genre and decade, with subtotals and a grand total.

    A movie has one decade but can have several genres, so a plain cube would overcount it in the
    cross-genre totals. Instead, each movie is exploded into one row per genre plus one row with a
    null genre, and only the decade is rolled up.
    """
    movie_genres = movies.select(
        F.explode(F.array_append("genre_keys", F.lit(None).cast("string"))).alias(
            "genre_key"
        ),
        decade_of(F.col("year")).alias("decade"),
        "rating",
    )
    grouped = movie_genres.groupingSets(
        [["genre_key", "decade"], ["genre_key"]], "genre_key", "decade"
    )
    counts = grouped.agg(
        F.count("*").alias("n_movies"), F.avg("rating").alias("mean_rating")
    )
    has_genre = F.col("genre_key").isNotNull()
    has_decade = F.col("decade").isNotNull()
    level = (
        F.when(has_genre & has_decade, "genre_decade")
        .when(has_genre, "genre")
        .when(has_decade, "decade")
        .otherwise("all")
    )
    return counts.select(level.alias("level"), "*")


def aggregate_monthly_votes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate votes for listable ``movies`` by genre and month, with trailing-window metrics."""
    timestamped_ratings = ratings.filter(F.col("rated_at").isNotNull())
    # Pre-aggregate to avoid join skew: even the most-voted movie has only one row per month.
    movie_totals = compute_vote_totals(
        timestamped_ratings, "movie_id", utc_month("rated_at").alias("month")
    )
    movie_genres = explode_genres(movie_totals.join(movies, "movie_id"))

    genre_window = Window.partitionBy("genre_key").orderBy(month_index("month"))
    previous_month = genre_window.rangeBetween(-1, -1)
    trailing_year = genre_window.rangeBetween(-11, 0)
    rolling_mean = F.sum("rating_sum").over(trailing_year) / F.sum("n_votes").over(
        trailing_year
    )
    return merge_totals(movie_genres, "genre_key", "month").select(
        "genre_key",
        "month",
        "n_votes",
        mean_of_totals().alias("mean_rating"),
        F.zeroifnull(F.sum("n_votes").over(previous_month)).alias("previous_votes"),
        rolling_mean.alias("mean_12_months"),
    )


def compute_genre_pairs(movies: DataFrame) -> DataFrame:
    """Compute the count, lift and mean rating of co-occurring genre pairs in catalog ``movies``.

    Pairs are generated once per distinct genre combination rather than once per movie. The width
    limit on a genre list bounds the number of pairs.
    """
    combinations = checkpointed(
        movies.groupBy("genre_keys").agg(
            F.count("*").alias("n_movies"), F.sum("rating").alias("rating_sum")
        )
    )
    genre_counts = explode_genres(combinations).groupBy("genre_key").sum("n_movies")
    subsequent_genres = F.filter("genre_keys", lambda genre: genre > F.col("genre_a"))
    pairs = (
        combinations.withColumn("genre_a", F.explode("genre_keys"))
        .withColumn("genre_b", F.explode(subsequent_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("n_movies").alias("n_movies"), F.sum("rating_sum").alias("rating_sum")
        )
        .join(genre_counts.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
    )
    pair_count = F.col("n_movies")
    catalog_size = combinations.select(F.sum("n_movies").cast("double")).scalar()
    lift = (
        pair_count * catalog_size / (F.col("size_a").cast("double") * F.col("size_b"))
    )
    mean_rating = F.col("rating_sum") / pair_count
    return pairs.select(
        "genre_a",
        "genre_b",
        pair_count,
        lift.alias("lift"),
        mean_rating.alias("mean_rating"),
    )


def search_facet_counts(
    spark: SparkSession, data_dir: str, pattern: str = "war"
) -> DataFrame:
    """Compute genre and decade facet counts that let a user refine a title search.

    ``level`` is ``genre_decade``, a ``genre`` or ``decade`` subtotal, or the grand total ``all``.
    A movie is counted once in each group it belongs to.

    Returns (level, genre_key, decade, n_movies, mean_rating).
    """
    return count_facets(
        filter_catalog(read_catalog_movies(spark, data_dir), Search(pattern=pattern))
    )


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's vote count and mean rating by the UTC month of ``rated_at``.

    ``previous_votes`` is the previous calendar month's count. ``mean_12_months`` is the rolling
    mean over the current month and the preceding eleven.

    Returns (genre_key, month, n_votes, mean_rating, previous_votes, mean_12_months).
    """
    return aggregate_monthly_votes(
        read_ratings(spark, data_dir), read_listable_movies(spark, data_dir)
    )


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each genre pair co-occurs and the mean rating of movies with both genres.

    ``lift`` is the ratio of the observed movie count to the count expected under independence.

    Returns (genre_a, genre_b, n_movies, lift, mean_rating).
    """
    return compute_genre_pairs(read_catalog_movies(spark, data_dir))
