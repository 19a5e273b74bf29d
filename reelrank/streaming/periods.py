"""Time ranges covered by a batch, as predicates that enable data skipping on sorted tables."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.dates import WEEK_MICROS, period_index

# Above this limit the closest ranges are merged, which widens the filter but never drops a row.
_MAX_RANGES = 24


class TimeRanges:
    """A small set of closed time ranges that covers every value of a timestamp column."""

    def __init__(self, rows: DataFrame, timestamp_col: str):
        micros = F.unix_micros(timestamp_col)
        weekly_bounds = rows.groupBy(period_index(timestamp_col, WEEK_MICROS)).agg(
            F.min(micros), F.max(micros)
        )
        spans = sorted((lower, upper) for _, lower, upper in weekly_bounds.collect())
        indices_by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        split_points = [
            i for i in indices_by_gap if spans[i][0] - spans[i - 1][1] > WEEK_MICROS
        ]
        bounds = (
            [0, *sorted(split_points[: _MAX_RANGES - 1]), len(spans)] if spans else []
        )
        self._ranges = [
            (spans[start][0], spans[end - 1][1]) for start, end in pairwise(bounds)
        ]

    def meet(
        self, start_col: str, end_col: str, before: int = 0, after: int = 0
    ) -> Column:
        """Return a predicate for rows whose ``start_col`` to ``end_col`` interval overlaps a range.

        Each range is padded by ``before`` and ``after``, in microseconds.
        """
        predicates = [
            (F.col(end_col) >= F.timestamp_micros(F.lit(lower - before)))
            & (F.col(start_col) <= F.timestamp_micros(F.lit(upper + after)))
            for lower, upper in self._ranges
        ]
        return reduce(or_, predicates, F.lit(False))
