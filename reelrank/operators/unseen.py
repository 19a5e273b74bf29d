"""Select the top-ranked unseen movies for each user and genre.

To avoid a cross join of users and movies, each ranked list is split into *pages* of 64 positions.
The movies a user has seen on a page are stored as a 64-bit bitmap, where unset bits mean unseen.

For nearly all users the first page has enough unseen movies, which needs only a top-64 per list
and one pass over the votes. Lists are fully ranked only as a fallback for the remaining users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordered import Order, with_group_row_number, top_n
from reelrank.operators.skew import Lookup, lookup_join
from reelrank.workspace import checkpointed, materialize_with_metrics

_PAGE_SIZE = 64
_REQUEST_KEYS = ["user_id", "genre_key"]


def get_top_unseen(
    candidates: DataFrame, order: Order, seen: DataFrame, requests: DataFrame, n: int
) -> DataFrame:
    """Return up to ``n`` top-ranked unseen movies for each requested user and genre.

    Args:
        candidates: (genre_key, movie_id) rows, plus any columns that ``order`` needs.
        order: Sort order within a genre. Must not produce ties.
        seen: Distinct (user_id, movie_id) rows. Scanned multiple times.
        requests: Distinct (user_id, genre_key) rows. Extra columns are passed through.

    Returns:
        The columns of ``requests`` and ``candidates``, plus the 1-based rank ``pick``.
    """
    top_candidates = Lookup(top_n(candidates, ["genre_key"], order, _PAGE_SIZE))
    first_pages = requests.withColumn("page", F.lit(0))
    needs_fallback = F.bit_count("marks") > _PAGE_SIZE - n
    pages = _with_seen_bitmap(first_pages, top_candidates.join(seen, ["movie_id"]))
    pages, (n_fallback,) = materialize_with_metrics(
        pages, n_crowded=F.count_if(needs_fallback)
    )

    columns = [*requests.columns, "pick", *candidates.drop("genre_key").columns]
    picks = top_candidates.join(
        _get_unseen_positions(pages.filter(~needs_fallback), n), ["genre_key", "place"]
    )
    if not n_fallback:
        return picks.select(*columns)
    fallback_requests = pages.filter(needs_fallback).select(*requests.columns)
    fallback_picks = _search_full_lists(candidates, order, seen, fallback_requests, n)
    return picks.select(*columns).union(fallback_picks.select(*columns))


def _search_full_lists(
    candidates: DataFrame, order: Order, seen: DataFrame, requests: DataFrame, n: int
) -> DataFrame:
    """Find the top ``n`` unseen movies for each request using the fully ranked lists.

    If a user has seen k movies in a list, only its first k + n positions need to be searched.
    Pages are searched independently, so even a single user's work is spread across tasks.
    """
    ranking = Lookup(with_group_row_number(candidates, ["genre_key"], order, "place"))
    seen_by_request = lookup_join(seen, requests.select(*_REQUEST_KEYS), ["user_id"])
    seen_positions = checkpointed(
        ranking.join(seen_by_request, ["genre_key", "movie_id"]).select(
            *_REQUEST_KEYS, "place"
        )
    )
    last_page = F.floor((F.zeroifnull("count") + n - 1) / _PAGE_SIZE)
    seen_counts = requests.join(
        seen_positions.groupBy(*_REQUEST_KEYS).count(), _REQUEST_KEYS, "left"
    )
    pages = seen_counts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), last_page))
    ).drop("count")
    unseen_positions = _get_unseen_positions(
        _with_seen_bitmap(pages, seen_positions), n
    ).drop("pick")
    return ranking.join(
        top_n(unseen_positions, _REQUEST_KEYS, ["place"], n, "pick"),
        ["genre_key", "place"],
    )


def _with_seen_bitmap(pages: DataFrame, seen_positions: DataFrame) -> DataFrame:
    """Add a ``marks`` bitmap to each page, with one bit set per position the user has seen."""
    position = F.col("place") - 1
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % _PAGE_SIZE).cast("int")
    )
    by_page = seen_positions.groupBy(
        *_REQUEST_KEYS, F.floor(position / _PAGE_SIZE).alias("page")
    )
    with_bitmap = pages.join(
        by_page.agg(F.bit_or(bit_mask).alias("marks")), [*_REQUEST_KEYS, "page"], "left"
    )
    return with_bitmap.fillna(0, ["marks"])


def _get_unseen_positions(pages: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` unseen positions of each page, ranked within the page as ``pick``."""
    bit, bitmap = F.col("bit"), F.col("marks")
    last_bit = F.least(F.bit_count(bitmap) + max(n - 1, 0), F.lit(_PAGE_SIZE - 1))
    cumulative_seen = F.bit_count(
        F.call_function("shiftleft", bitmap, _PAGE_SIZE - 1 - bit)
    )
    return (
        pages.withColumn("bit", F.explode(F.sequence(F.lit(0), last_bit)))
        .withColumns(
            {
                "place": F.col("page") * _PAGE_SIZE + bit + 1,
                "pick": bit + 1 - cumulative_seen,
            }
        )
        .filter((F.bit_get(bitmap, bit) == 0) & (F.col("pick") <= n))
        .drop("page", "marks", "bit")
    )
