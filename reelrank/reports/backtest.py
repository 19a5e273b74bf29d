"""Backtesting of ranking rules: historical rankings evaluated against later ratings."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ordered import top_n
from reelrank.operators.skew import prefilter_by_keys
from reelrank.plans.catalog import explode_genres, rank_order, read_listable_movies
from reelrank.plans.votes import (
    EARLIER_SNAPSHOT,
    current_votes,
    mean_of_totals,
    compute_movie_scores,
    read_ratings,
    received_before,
    compute_vote_totals,
)
from reelrank.reports.rankings import compute_damped_scores
from reelrank.workspace import checkpointed


def compute_rule_scores(ratings: DataFrame, prior_votes: int) -> DataFrame:
    """Compute each movie's ``score`` under each ranking ``rule``."""
    scores_by_rule = {
        "plain": compute_movie_scores(compute_vote_totals(ratings, "movie_id")),
        "weighted": compute_damped_scores(ratings, prior_votes),
        "current": compute_movie_scores(
            compute_vote_totals(current_votes(ratings), "movie_id")
        ),
    }
    tagged_scores = [
        scores.select(F.lit(rule), "*") for rule, scores in scores_by_rule.items()
    ]
    return reduce(DataFrame.union, tagged_scores).toDF(
        "rule", "movie_id", "n_votes", "score"
    )


def evaluate_rankings(rankings: DataFrame, holdout_ratings: DataFrame) -> DataFrame:
    """Evaluate ``rankings`` of (rule, genre_key, movie_id, score) against ``holdout_ratings``."""
    totals = compute_vote_totals(
        prefilter_by_keys(holdout_ratings, rankings.select("movie_id")), "movie_id"
    )
    holdout_mean = mean_of_totals()
    return (
        rankings.join(totals, "movie_id", "left")
        .groupBy("rule", "genre_key")
        .agg(
            F.count("*").cast("int").alias("n_listed"),
            F.count(holdout_mean).cast("int").alias("n_judged"),
            F.avg(holdout_mean).alias("later_rating"),
            F.avg(F.abs(holdout_mean - F.col("score"))).alias("mean_error"),
        )
    )


def backtest_ranking_rules(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = EARLIER_SNAPSHOT,
    n: int = 10,
    prior_votes: int = 10,
) -> DataFrame:
    """Backtest each ranking rule against later votes, to help choose which one to publish.

    Each genre's top ``n`` is computed from the votes received before ``cut_off`` under three rules:
    ``plain`` mean, ``weighted`` mean and mean of ``current`` votes. Later votes form the holdout
    set, and only movies with holdout votes are evaluated. ``later_rating`` is the average of their
    holdout means, and ``mean_error`` is the mean absolute error against their ranking scores.

    Returns (rule, genre_key, n_listed, n_judged, later_rating, mean_error).
    """
    ratings = read_ratings(spark, data_dir)
    is_before_cutoff = received_before(cut_off)
    scores = compute_rule_scores(ratings.filter(is_before_cutoff), prior_votes)
    genre_scores = explode_genres(
        read_listable_movies(spark, data_dir).join(scores, "movie_id")
    )
    rankings = top_n(genre_scores, ["rule", "genre_key"], rank_order("score"), n)
    rankings = checkpointed(rankings.select("rule", "genre_key", "movie_id", "score"))
    return evaluate_rankings(rankings, ratings.filter(~is_before_cutoff))
