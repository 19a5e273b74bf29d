"""Frequent itemset mining over the movies that users like.

Frequent pairs come from audience overlap. Larger itemsets extend them one movie at a time, in id
order. Unlike FP-growth, no task has to hold a tree of all baskets in memory.

A *projected basket* is one row per user and liked itemset: ``movies`` is the itemset prefix, and
``options`` holds that user's candidate extensions.
"""

import functools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cooccurrence import (
    to_matrix_entries,
    compute_audience_overlaps,
    compute_item_stats,
)
from reelrank.operators.skew import lookup_join
from reelrank.plans.votes import get_current_likes, read_ratings
from reelrank.workspace import checkpointed, stored


def find_frequent_itemsets(likes: DataFrame, min_users: int) -> DataFrame:
    """Return (movies, n_users) for itemsets of size 2 or more with ``n_users >= min_users``."""
    levels = [_find_frequent_pairs(likes, min_users)]
    baskets = _extend_itemsets(_build_baskets(likes, levels[0]))
    while not levels[-1].isEmpty():
        baskets = _extend_itemsets(_prune_candidates(baskets, levels[-1]))
        candidates = (
            _extend_itemsets(baskets)
            .groupBy("movies")
            .agg(F.count("*").alias("n_users"))
        )
        levels.append(checkpointed(candidates.filter(F.col("n_users") >= min_users)))
    return functools.reduce(DataFrame.union, levels)


def _find_frequent_pairs(likes: DataFrame, min_users: int) -> DataFrame:
    entries = to_matrix_entries(likes, "movie_id")
    item_stats = compute_item_stats(entries).withColumn("min_common", F.lit(min_users))
    pairs = compute_audience_overlaps(entries, item_stats).select(
        F.array("item_a", "item_b"), "n_common"
    )
    return checkpointed(pairs.toDF("movies", "n_users"))


def _build_baskets(likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build empty-prefix baskets for the users who could support a frequent 3-itemset.

    Only movies in a frequent pair are candidates, so the support threshold keeps baskets small.
    """
    frequent_items = pairs.select(F.explode("movies").alias("movie_id")).distinct()
    return (
        lookup_join(likes, frequent_items, ["movie_id"], "left_semi")
        .groupBy("user_id")
        .agg(F.collect_list("movie_id").alias("options"))
        .filter(F.size("options") > 2)
        .select(F.array().cast("array<bigint>").alias("movies"), "options")
    )


def _prune_candidates(baskets: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep extensions that form a frequent itemset, and drop baskets left with fewer than two."""
    prefix = F.slice("movies", 1, F.size("movies") - 1).alias("movies")
    last_item = F.element_at("movies", -1)
    extensions = frequent_itemsets.groupBy(prefix).agg(
        F.collect_list(last_item).alias("endings")
    )
    candidates = F.array_intersect("options", "endings").alias("options")
    pruned = lookup_join(baskets, extensions, ["movies"]).select("movies", candidates)
    return checkpointed(pruned.filter(F.size("options") > 1))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each prefix by each of its candidates, keeping only higher ids as candidates."""
    added_item = F.col("added")
    return baskets.withColumn("added", F.explode("options")).select(
        F.array_append("movies", added_item).alias("movies"),
        F.filter("options", lambda item: item > added_item).alias("options"),
    )


def liked_together_sets(
    spark: SparkSession, data_dir: str, min_users: int = 10, one_user_in: int = 200
) -> DataFrame:
    """Find frequent itemsets of liked movies, as candidates for bundles.

    A user likes a movie if their current vote is at least 4. An itemset is frequent if at least
    ``min_users`` users like all its movies and its ``support`` is at least ``1 / one_user_in``.
    Support is measured as a fraction of the users who like two or more movies.

    Returns (movie_ids, n_movies, n_users, support), with the ids ascending and comma-separated.
    """
    likes = stored(get_current_likes(read_ratings(spark, data_dir)))
    n_users = likes.groupBy("user_id").count().filter(F.col("count") > 1).count()
    return find_frequent_itemsets(
        likes, max(min_users, math.ceil(n_users / one_user_in))
    ).select(
        F.array_join(F.col("movies").cast("array<string>"), ",").alias("movie_ids"),
        F.size("movies").alias("n_movies"),
        "n_users",
        (F.col("n_users") / n_users).alias("support"),
    )
