"""Rating validation and rounding for storage and display.

Storage and display rounding both scale a binary float and then round half to even. Spark's
``round`` and ``bround`` work on decimal digits and give different results: a stored 3.55 is
slightly below 3.55, so it must display as 3.5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
MAX_DISLIKED_RATING = 2.0
MIN_LIKED_RATING = 4.0


def is_finite(number: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_valid_rating(rating: Column) -> Column:
    """Check that the rating is a multiple of 0.5 within the valid range."""
    return rating.between(MIN_RATING, MAX_RATING) & (F.rint(rating * 2) == rating * 2)


def clip_rating(rating: Column) -> Column:
    """Clip the rating to [MIN_RATING, MAX_RATING]."""
    return F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), rating))


def to_stored_rating(mean: Column) -> Column:
    """Round a mean to five decimals as a 32-bit float, the value used for storage and ranking."""
    return (F.rint(mean * 100_000.0) / 100_000.0).cast("float")


def shown_rating(rating: Column) -> Column:
    """Round a stored rating to one decimal for display in search results."""
    return F.rint(rating.cast("double") * 10.0) / 10.0


def quantize_score(score: str) -> Column:
    """Quantize a score to six decimals for ranking, so summation order does not break ties."""
    return F.floor(F.col(score) * 1e6 + 0.5)
