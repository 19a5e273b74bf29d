"""Numbering, top-N, running values and as-of joins over groups of any size.

A plain window sends a whole group to one task. Here rows are range-partitioned into *slices*, so a
large group spans many tasks. Each slice is processed alone and then corrected by what the group's
other slices hold. Only a slice's first and last group can reach beyond it, so the corrections are
at most two rows per partition, however large the data is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.operators.skew import broadcast_if_small
from reelrank.workspace import materialize_with_metrics

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function split into three stages so that it can be evaluated per slice.

    Attributes:
        summary: A partial aggregate of a group's rows in one slice.
        across_slices: Computes a slice's *carry*, the state it needs from the other slices, from
            the summary and a window over the group's slices.
        within_slice: Computes the result from the carry and a window over the group's rows in the
            slice. The carry is null for a group contained in a single slice.
    """

    summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    within_slice: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        F.sum(value),
        lambda total, window: F.sum(total).over(window.rowsBetween(_START, -1)),
        lambda carry, window: F.zeroifnull(carry)
        + F.sum(value).over(window.rowsBetween(_START, 0)),
    )


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the entire group."""
    return Scan(
        F.sum(value),
        lambda total, window: F.sum(total).over(window.rowsBetween(_START, _END)),
        lambda carry, window: F.coalesce(
            carry, F.sum(value).over(window.rowsBetween(_START, _END))
        ),
    )


def lag(value: Column) -> Scan:
    """Build a scan for a non-null ``value`` from the previous row; null on a group's first row."""
    return Scan(
        F.max_by(value, _POSITION_COLUMN),
        lambda last, window: F.lag(last).over(window),
        lambda carry, window: F.coalesce(F.lag(value).over(window), carry),
    )


def lead(value: Column) -> Scan:
    """Build a scan for a non-null ``value`` from the next row; null on a group's last row."""
    return Scan(
        F.min_by(value, _POSITION_COLUMN),
        lambda first, window: F.lead(first).over(window),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


def latest(value: Column) -> Scan:
    """Build a scan that forward-fills the last non-null ``value`` within the group."""
    return Scan(
        F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN))),
        lambda last, window: F.last(last, True).over(window.rowsBetween(_START, -1)),
        lambda carry, window: F.nvl(
            F.last(value, True).over(window.rowsBetween(_START, 0)), carry
        ),
    )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, **scans: Scan
) -> DataFrame:
    """Add one column per scan, grouped by the non-null ``keys`` and ordered by ``order_by``."""
    sliced, n_slices = _range_partition(df, [*keys, *order_by])
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(_POSITION_COLUMN)
    if n_slices <= 1:
        carries = dict.fromkeys(scans, F.lit(None))
    else:
        sliced = sliced.join(
            F.broadcast(_compute_carries(sliced, keys, scans)),
            [_SLICE_COLUMN, *keys],
            "left",
        )
        # Partition by slice id; hashing would put several slices of a large group in one partition.
        sliced = sliced.repartitionById(n_slices, F.col(_SLICE_COLUMN))
        carries = {name: F.col("_carry")[name] for name in scans}
    scan_cols = [
        scan.within_slice(carries[name], slice_window).alias(name)
        for name, scan in scans.items()
    ]
    return sliced.select(*df.columns, *scan_cols)


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add the ``value_col`` in effect for each fact's key at its timestamp, or null if none was.

    Both sides are unioned and sorted by time, which avoids joining a fact to every state of its key.

    Args:
        facts: Rows with the non-null ``keys`` and a time column.
        states: Rows with the ``keys``, the ``order_by`` columns and a non-null ``value_col``.
        order_by: The time column, followed by tiebreakers for states with the same time. A state is
            effective from its time, inclusive, or from the beginning if its time is null.
    """
    time_col, *tiebreakers = order_by
    is_fact = F.col(value_col).isNull()
    timeline = facts.unionByName(states, allowMissingColumns=True)
    filled = scan_groups(
        timeline,
        keys,
        [time_col, is_fact, *tiebreakers],
        _state=latest(F.col(value_col)),
    )
    return filled.filter(is_fact).select(
        *facts.columns, F.col("_state").alias(value_col)
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str = "row_no"
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at 1. The result stays sorted."""
    sliced, n_slices = _range_partition(df, order_by)
    offsets = [1] * n_slices
    if n_slices > 1:
        slice_stats = (
            sliced.groupBy(_SLICE_COLUMN)
            .agg(F.min(_POSITION_COLUMN), F.count("*"))
            .collect()
        )
        next_row_number = 1
        for slice_id, first_position, n_rows in sorted(slice_stats):
            offsets[slice_id] = next_row_number - first_position
            next_row_number += n_rows
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col(_SLICE_COLUMN)]
    row_number = F.col(_POSITION_COLUMN) + offset
    return sliced.select(row_number.alias(output_col), *df.columns)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 within each group of non-null ``keys``, using a single sort."""
    sliced, _ = _range_partition(df, [*keys, *order_by])
    slice_stats = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        F.max(_POSITION_COLUMN).alias("_last"), F.count("*").alias("_size")
    )
    last_row_number = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    )
    offsets = slice_stats.select(
        _SLICE_COLUMN, *keys, (last_row_number - F.col("_last")).alias("_shift")
    )
    with_offsets = sliced.join(broadcast_if_small(offsets), [_SLICE_COLUMN, *keys])
    return with_offsets.select(
        *df.columns, (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(output_col)
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int | None,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, or all rows if ``n`` is None, with a 1-based rank.

    For small ``n``, Spark's window group limit truncates each group to ``n`` rows on the map side,
    so the window processes few rows. Above the threshold for that optimization, groups are ranked
    in slices. The rank is an int if ``n`` fits in one, and a bigint otherwise.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n is not None and n <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked = with_group_row_number(df, keys, order_by, rank_col)
    if n is None:
        return ranked
    rank = F.col(rank_col)
    return ranked.filter(rank <= n).withColumn(
        rank_col, rank.cast("int" if n < 2**31 else "long")
    )


def _range_partition(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Sort the rows into slices and return them with the slice count.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    position_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    sliced, metrics = materialize_with_metrics(
        df.orderBy(*order_by).withColumns(position_cols), last=F.max(_SLICE_COLUMN)
    )
    return sliced, (metrics.last or 0) + 1


def _compute_carries(
    sliced: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute the per-slice carries for groups that span multiple slices."""
    group_window = Window.partitionBy(*keys)
    summaries = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *[scan.summary.alias(name) for name, scan in scans.items()]
    )
    carry_cols = [
        scan.across_slices(F.col(name), group_window.orderBy(_SLICE_COLUMN)).alias(name)
        for name, scan in scans.items()
    ]
    return (
        summaries.select(
            _SLICE_COLUMN,
            *keys,
            *carry_cols,
            F.count("*").over(group_window).alias("_span"),
        )
        .filter(F.col("_span") > 1)
        .select(_SLICE_COLUMN, *keys, F.struct(*scans).alias("_carry"))
    )
