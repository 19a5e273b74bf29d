"""Naive Bayes classifier that predicts a movie's genre from its title and release year.

The model is a sparse table of (term, genre) weights, trained and applied with aggregations and
joins. Neither the vocabulary nor the set of genres has to fit in one machine's memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import decade_of
from reelrank.functions.text import NO_GENRES, fold, tokenize_title
from reelrank.learning.evaluation import is_test_year, report
from reelrank.operators.ordered import top_n
from reelrank.operators.skew import lookup_join, repartition_with_salt
from reelrank.plans.catalog import genre_entries, split_year
from reelrank.plans.staging import read_staged_movies
from reelrank.sources.schemas import SERVING_GENRE_WIDTH
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

_MODEL_PATH = "models/missing_genres"
# Pseudo-count that smooths each term's genre distribution towards the overall genre priors.
_PRIOR_MOVIES = 10.0
# Sentinel term added to every movie so that the most frequent genre is always a candidate.
_PRIOR_TERM = ""


def build_labelled_terms(movies: DataFrame) -> DataFrame:
    """Convert movies with a year to (movie_id, year, terms, labels), with valid genres as labels."""
    genre_keys = F.array_distinct(F.transform(genre_entries(), fold))
    labels = F.filter(
        genre_keys,
        lambda key: (key != NO_GENRES) & (F.length(key) <= SERVING_GENRE_WIDTH),
    )
    decade = F.concat(F.lit("decade:"), decade_of(F.col("year")))
    terms = F.array_append(tokenize_title("title"), decade)
    return movies.select(
        "movie_id", "year", terms.alias("terms"), labels.alias("labels")
    )


def fit_genre_model(training: DataFrame) -> DataFrame:
    """Fit the model and return its weights as (term, label, prior, evidence).

    A genre's score is the log of its ``prior`` plus the summed ``evidence`` of the movie's terms.
    Evidence is relative to a term that never co-occurs with the genre, so such pairs need no row.
    """
    n_movies = training.select(F.count("*")).scalar()
    labelled = training.withColumn("label", F.explode("labels"))
    prior = (F.col("count") / n_movies).alias("prior")
    priors = checkpointed(labelled.groupBy("label").count().select("label", prior))
    term_label_counts = (
        labelled.withColumn("term", F.explode("terms")).groupBy("term", "label").count()
    )
    evidence = F.log1p(F.col("count") / (_PRIOR_MOVIES * F.col("prior"))).alias(
        "evidence"
    )
    weights = lookup_join(term_label_counts, priors, ["label"]).select(
        "term", "label", "prior", evidence
    )
    most_frequent_label = priors.orderBy(F.desc("prior"), "label").limit(1)
    return weights.union(
        most_frequent_label.select(F.lit(_PRIOR_TERM), "label", "prior", F.lit(0.0))
    )


def predict_genres(model: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the most likely genre for each movie as (movie_id, suggested)."""
    terms = movies.select(
        "movie_id", F.explode(F.array_append("terms", _PRIOR_TERM)).alias("term")
    )
    # The join fans each movie out to most genres, so size tasks by joined rows rather than movies.
    scores = (
        repartition_with_salt(lookup_join(terms, model, ["term"]), ["movie_id"])
        .groupBy("movie_id", "label", "prior")
        .agg(F.round(F.log("prior") + F.sum("evidence"), 9).alias("score"))
    )
    top_labels = top_n(scores, ["movie_id"], [F.desc("score"), "label"], 1)
    return top_labels.select("movie_id", F.col("label").alias("suggested"))


def evaluate_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the accuracy of ``suggested`` and of a most-frequent-genre baseline.

    A prediction is correct if it matches any of the movie's labels.
    """
    most_frequent_label = (
        model.filter(F.col("term") == _PRIOR_TERM).select("label").scalar()
    )

    def compute_accuracy(prediction_col: str) -> Column:
        return F.avg(F.array_contains("labels", F.col(prediction_col)).cast("int"))

    return predictions.withColumn("commonest", most_frequent_label).agg(
        F.count("*").alias("n_test"),
        compute_accuracy("suggested").alias("model_accuracy"),
        compute_accuracy("commonest").alias("baseline_accuracy"),
    )


def suggest_missing_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a genre for movies that are excluded from the catalog because they have none.

    The model is trained on the titles and years of movies with genres. Movies from every fifth
    release year are held out (``role`` is ``test``) to compare it with a baseline that always
    predicts the most frequent genre. The other rows have no genre (``role`` is ``missing``).

    Writes ``weights`` and ``metrics`` in ``models/missing_genres``.
    Returns (movie_id, role, suggested).
    """
    warehouse = Warehouse(spark, output_dir)
    movies = checkpointed(
        build_labelled_terms(split_year(read_staged_movies(spark, data_dir)))
    )
    has_labels = F.size("labels") > 0
    is_training = has_labels & ~is_test_year()
    model = warehouse.publish(
        f"{_MODEL_PATH}/weights", fit_genre_model(movies.filter(is_training))
    )

    movies_to_score = movies.filter(~is_training)
    predictions = checkpointed(
        movies_to_score.join(predict_genres(model, movies_to_score), "movie_id", "left")
    )
    report(
        warehouse, _MODEL_PATH, evaluate_accuracy(predictions.filter(has_labels), model)
    )
    role = F.when(has_labels, "test").otherwise("missing")
    return predictions.select("movie_id", role.alias("role"), "suggested")
