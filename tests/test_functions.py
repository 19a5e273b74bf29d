from datetime import date

import pytest
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_day, utc_month
from reelrank.functions.ratings import is_finite, shown_rating, to_stored_rating
from reelrank.functions.text import (
    fold,
    is_valid_pattern,
    extract_release_year,
    strip_year_suffix,
)
from tests.samples import at


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "key"),
    [
        ("Mélodrame  ", "MELODRAME"),
        (" drama", " DRAMA"),
        ("war\t", "WAR\t"),
        ("Straße", "STRASSE"),
        ("ﬁlm", "FILM"),
        ("ÿİı", "YII"),
        ("øłæ", "ØŁÆ"),
        ("й", "Й"),
        ("é", "É"),
    ],
)
def test_fold(spark, text, key):
    assert evaluate_column(spark, fold(F.lit(text))) == key


@pytest.mark.parametrize(
    ("title", "name", "year"),
    [
        ("Remake (1984) (2001)", "Remake (1984)", 2001),
        ("Padded  (1999) \t　", "Padded ", 1999),
        ("No-break (0000)", "No-break", 0),
        (" (1999)", "", 1999),
    ],
)
def test_year_is_split_from_title(spark, title, name, year):
    assert evaluate_column(spark, strip_year_suffix(F.lit(title))) == name
    assert evaluate_column(spark, extract_release_year(F.lit(title))) == year


@pytest.mark.parametrize(
    "title",
    [
        "Tight(1999)",
        "Range (2006-2007)",
        "A (1999) cut",
        "A (1999)\n",
        "A (１９９９)",
        "",
    ],
)
def test_release_year_is_null_without_valid_year_suffix(spark, title):
    assert evaluate_column(spark, extract_release_year(F.lit(title))) is None


@pytest.mark.parametrize(
    ("mean", "shown"), [(4.25, 4.2), (3.55, 3.5), (3.45, 3.5), (4.75, 4.8)]
)
def test_shown_rating_rounds_the_stored_float(spark, mean, shown):
    assert evaluate_column(spark, shown_rating(to_stored_rating(F.lit(mean)))) == shown


@pytest.mark.parametrize("number", [None, float("nan"), float("inf"), float("-inf")])
def test_is_finite_rejects_null_nan_and_infinity(spark, number):
    assert evaluate_column(spark, is_finite(F.lit(number).cast("double"))) is False


@pytest.mark.parametrize(
    ("pattern", "valid"),
    [
        (r"\p{IsGreek}++", True),
        ("", True),
        (None, True),
        ("(war", False),
        ("(?P<x>a)", False),
    ],
)
def test_patterns_are_validated_as_java_regex(spark, pattern, valid):
    assert (
        evaluate_column(spark, is_valid_pattern(F.lit(pattern).cast("string"))) is valid
    )


def test_day_and_month_truncation_uses_utc(spark):
    assert evaluate_column(spark, utc_month(F.lit(at("2024-03-01")))) == date(
        2024, 3, 1
    )
    assert evaluate_column(spark, utc_day(F.timestamp_micros(F.lit(-1)))) == date(
        1969, 12, 31
    )
