"""Exact audience overlaps between items, computed as a tiled sparse matrix product.

A self-join on the user would shuffle and aggregate one row for every pair of votes by the same
user. Instead, items are hashed into blocks and each block's votes are packed into one row of a
stored table, so each vote is shuffled and written once. Spark rereads those rows to pair them into
tiles. A task multiplies one block by a *strip* of other blocks, one tile at a time and in small
batches, and returns only the requested pairs. The number of strips does not grow with the number of
votes, so neither does the number of top-k candidates per item. Disk usage is linear in the number
of votes; read volume is quadratic in the number of blocks.

Both kinds of skew are handled without dropping any pair:

* A hot item, with more votes than the block capacity, gets its own block. It is sharded by user,
  and Spark sums the partial results of the shards.
* A *dense* user, who has voted on a very large number of items, is not expanded into pairs. Their
  weights are stored as an item column instead, and added to the pairs generated by other users. A
  pair that requires n common users has at least one outside each item's n - 1 most active users.
  Dense users therefore generate pairs only for items that have more than n - 1 of them, and only
  the least active ones do.

Users are hashed into buckets (the ``crowd`` column). There are few enough buckets to count them in
the same scan as the items, and only a bucket above the dense-user threshold can hold a dense user.
"""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.arrays import Columns, from_bytes, to_bytes
from reelrank.operators.blocks import run_starts, stacked, taken
from reelrank.operators.skew import numeric_rows_fit_broadcast
from reelrank.session import rows_per_task, session_settings
from reelrank.workspace import materialize_with_metrics, eager_shuffle_cleanup, stored

MAX_DENSE_USERS = 64

# A packed vote is much smaller than a Spark row, so a block holds this many tasks' worth of votes.
_TASKS_PER_BLOCK = 2
_MIN_STRIPS = 4
# Enough buckets to keep the average one below the dense-user threshold, up to billions of votes.
_USER_BUCKETS = 1 << 16
_BLOCK_KEYS = ["turn", "n_shards", "block", "shard"]
_PACKED_BLOCK_SCHEMA = (
    "n_shards BIGINT, block BIGINT, shard BIGINT, most_users BIGINT, fewest_needed BIGINT, "
    "data BINARY"
)
# Read each packed block as its own partition, and send it to Python in its own Arrow batch.
_BLOCK_SCAN_CONF = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "2g",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}
_PAIR_COLUMNS = ["item_a", "item_b", "audience_a", "audience_b"]
_PARTIAL_PAIR_SCHEMA = (
    "item_a BIGINT, item_b BIGINT, audience_a BIGINT, audience_b BIGINT, min_common BIGINT, "
    "n_sparse BIGINT, sparse_cosine DOUBLE, n_dense BIGINT, dense_cosine DOUBLE, is_whole BOOLEAN"
)
_CODEC = "zstd"
_DENSE_WEIGHT_PREFIX = "dense_weight_"
_PRODUCTS_PER_BATCH = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_audience_overlaps(
    votes: DataFrame,
    items: DataFrame,
    best: int | None = None,
    crowds: DataFrame | None = None,
) -> DataFrame:
    """Return one row per item pair with enough common users, with ``item_a < item_b``.

    Args:
        votes: (user_id, item, weight), at most one row per user and item. Scanned multiple times.
        items: (item, audience, norm, min_common) for the items to compare: the vote count, the L2
            norm of the weight vector, and the minimum number of common users a pair requires.
        best: If set, pairs are listed per item instead, with that item as ``item_a``. Each item
            gets at least its top ``best`` pairs, ranked by cosine rounded to six decimal places,
            with ties broken by the lower ``item_b``.
        crowds: Optional precomputed (crowd, audience) vote counts per user bucket, which avoid a
            per-user count over all votes.

    Returns:
        (item_a, item_b, audience_a, audience_b, n_common, cosine).
    """
    spark = votes.sparkSession
    with eager_shuffle_cleanup(spark):
        items, (n_items, n_votes) = materialize_with_metrics(
            items.filter(F.col("audience") >= F.col("min_common")),
            n_items=F.count("*"),
            n_votes=F.zeroifnull(F.sum("audience")),
        )
        # A dense-user column widens every vote, so it must save more pairs than there are votes.
        candidate_votes = (
            votes
            if crowds is None
            else _filter_large_buckets(votes, crowds, min_pairs=n_votes)
        )
        dense_users = find_dense_users(
            candidate_votes, MAX_DENSE_USERS, min_pairs=n_votes
        )
        weighted_items = _with_dense_weights(items, candidate_votes, dense_users)
        blocks = _build_packed_blocks(
            _prefix_filter_votes(votes, candidate_votes, items, dense_users),
            weighted_items,
            n_items,
            n_votes,
        )

    with session_settings(spark, _BLOCK_SCAN_CONF):
        tiles = _build_tiles(blocks, per_item=bool(best))
        partial_pairs = stored(
            tiles.mapInArrow(
                lambda batches: _multiply_tiles(batches, dense_users, best),
                _PARTIAL_PAIR_SCHEMA,
            )
        )
    unsharded_pairs = partial_pairs.filter("is_whole").selectExpr(
        *_PAIR_COLUMNS,
        "n_sparse + n_dense AS n_common",
        "sparse_cosine + dense_cosine AS cosine",
    )
    # An item's shards have disjoint sparse users, but all report the same dense users.
    n_common = F.sum("n_sparse") + F.max("n_dense")
    cosine = F.sum("sparse_cosine") + F.max("dense_cosine")
    merged_pairs = (
        partial_pairs.filter("NOT is_whole")
        .groupBy(*_PAIR_COLUMNS, "min_common")
        .agg(n_common.alias("n_common"), cosine.alias("cosine"))
        .filter(F.col("n_common") >= F.col("min_common"))
        .drop("min_common")
    )
    if best:
        return unsharded_pairs.union(symmetrize_pairs(merged_pairs))
    return symmetrize_pairs(unsharded_pairs.union(merged_pairs)).filter(
        "item_a < item_b"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from ``compute_audience_overlaps`` in both directions."""
    both_directions = F.stack(
        F.lit(2), *_PAIR_COLUMNS, "item_b", "item_a", "audience_b", "audience_a"
    )
    return pairs.select(both_directions.alias(*_PAIR_COLUMNS), "n_common", "cosine")


def to_matrix_entries(
    votes: DataFrame, item_col: str, weight: Column | float = 1.0
) -> DataFrame:
    """Project rows with a ``user_id`` to the (user_id, item, weight) schema this module uses."""
    return votes.select(
        "user_id", F.col(item_col).alias("item"), F.lit(weight).alias("weight")
    )


def compute_item_stats(votes: DataFrame, with_crowds: bool = False) -> DataFrame:
    """Aggregate (user_id, item, weight) rows into (item, audience, norm).

    ``with_crowds`` adds one row per user bucket and a ``crowd`` column, which is null on item rows.
    """
    if with_crowds:
        votes = votes.withColumn("crowd", _user_bucket())
        grouped = votes.groupingSets([["item"], ["crowd"]], "item", "crowd")
    else:
        grouped = votes.groupBy("item")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    return grouped.agg(F.count("*").alias("audience"), norm.alias("norm"))


def find_dense_users(votes: DataFrame, max_users: int, min_pairs: int = 0) -> list[int]:
    """Return up to ``max_users`` dense user ids, most active first.

    A user is dense if their votes generate more pairs than both ``min_pairs`` and a task's capacity.
    """
    if max_users < 1:
        return []
    vote_counts = votes.groupBy("user_id").count()
    dense_users = vote_counts.filter(
        F.col("count") > _max_sparse_votes(votes.sparkSession, min_pairs)
    )
    return [
        row.user_id
        for row in dense_users.orderBy(F.desc("count"), "user_id").take(max_users)
    ]


def _max_sparse_votes(spark: SparkSession, min_pairs: int) -> int:
    """Return the vote count above which a user is considered dense."""
    return math.isqrt(2 * max(min_pairs, rows_per_task(spark)))


def _user_bucket() -> Column:
    return F.pmod(F.hash("user_id"), F.lit(_USER_BUCKETS))


def _filter_large_buckets(
    votes: DataFrame, crowds: DataFrame, min_pairs: int
) -> DataFrame:
    """Keep the votes in buckets that may hold a dense user. Skips the scan if there are none."""
    is_large = F.col("audience") > _max_sparse_votes(votes.sparkSession, min_pairs)
    large_buckets = [
        bucket for (bucket,) in crowds.filter(is_large).select("crowd").collect()
    ]
    return (
        stored(votes.filter(_user_bucket().isin(large_buckets)))
        if large_buckets
        else votes.limit(0)
    )


def _prefix_filter_votes(
    votes: DataFrame,
    candidate_votes: DataFrame,
    items: DataFrame,
    dense_users: list[int],
) -> DataFrame:
    """Drop the votes of each item's ``min_common - 1`` most active dense users.

    ``candidate_votes`` is a subset of ``votes`` that must include every vote of the dense users.
    """
    if not dense_users:
        return votes
    is_dense = F.col("user_id").isin(dense_users)
    activity_rank = F.array_position(F.lit(dense_users), F.col("user_id"))
    rank_in_item = F.row_number().over(
        Window.partitionBy("item").orderBy(activity_rank)
    )
    ranked = (
        candidate_votes.filter(is_dense)
        .withColumn("place", rank_in_item)
        .join(items, "item")
    )
    return votes.filter(~is_dense).union(
        ranked.filter("place >= min_common").select(votes.columns)
    )


def _with_dense_weights(
    items: DataFrame, votes: DataFrame, dense_users: list[int]
) -> DataFrame:
    """Add one weight column per dense user to the items, null where the user has no vote."""
    if not dense_users:
        return items
    weight_cols = [
        F.max(F.when(F.col("user_id") == user_id, F.col("weight"))).alias(
            f"{_DENSE_WEIGHT_PREFIX}{i}"
        )
        for i, user_id in enumerate(dense_users)
    ]
    weights_by_item = (
        votes.filter(F.col("user_id").isin(dense_users))
        .groupBy("item")
        .agg(*weight_cols)
    )
    return items.join(weights_by_item, "item", "left")


def _build_packed_blocks(
    votes: DataFrame, items: DataFrame, n_items: int, n_votes: int
) -> DataFrame:
    """Pack and store the votes as one row per regular block and one per shard of a hot item.

    ``n_shards`` exceeds 1 only for a hot item, whose id is then used as the block id. ``turn`` is
    the target partition id. It is consecutive across regular blocks and across the shards of one
    item, so they are distributed round-robin.
    """
    spark = votes.sparkSession
    block_capacity = _TASKS_PER_BLOCK * rows_per_task(spark)
    min_blocks_for_parallelism = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    n_blocks = max(math.ceil(n_votes / block_capacity), min_blocks_for_parallelism)

    n_shards = F.col("n_shards")
    shard = F.col("shard")
    items = items.withColumn("n_shards", F.ceil(F.col("audience") / block_capacity))
    item_bucket = F.pmod(F.xxhash64(F.col("item").cast("long")), F.lit(n_blocks))
    partition_cols = {
        "block": F.when(n_shards > 1, F.col("item")).otherwise(item_bucket),
        "turn": F.pmod(item_bucket + shard, F.lit(n_blocks)).cast("int"),
    }

    def partition_by_block(df: DataFrame, shard_expr: Column) -> DataFrame:
        df = df.withColumn("shard", shard_expr).withColumns(partition_cols)
        return df.repartitionById(n_blocks, F.col("turn"))

    shard_counts = items.select("item", "n_shards")
    user_shard = F.pmod(F.xxhash64("user_id"), n_shards)
    items = partition_by_block(items, F.explode(F.sequence(F.lit(0), n_shards - 1)))
    if numeric_rows_fit_broadcast(shard_counts, n_items):
        votes = partition_by_block(
            votes.join(F.broadcast(shard_counts), "item"), user_shard
        )
    else:
        # Broadcast only the hot items, of which there are fewer than blocks. The remaining items
        # are co-partitioned with their votes, so that join needs no extra shuffle.
        votes = votes.join(
            F.broadcast(shard_counts.filter(n_shards > 1)), "item", "left"
        )
        votes, join_keys = partition_by_block(
            votes.fillna(1, ["n_shards"]), user_shard
        ), [*_BLOCK_KEYS, "item"]
        votes = votes.join(items.select(join_keys).hint("shuffle_hash"), join_keys)
    # Both sides share lineage with the items, so re-alias the columns to avoid ambiguous references.
    votes, items = (df.toDF(*df.columns).groupBy(*_BLOCK_KEYS) for df in (votes, items))
    # Parquet is read in multi-row batches, so write each of these large rows to its own file.
    return stored(
        votes.cogroup(items).applyInArrow(_pack_block, _PACKED_BLOCK_SCHEMA),
        maxRecordsPerFile=1,
    )


def _pack_block(votes: pa.Table, items: pa.Table) -> pa.Table:
    """Serialize a block into one row, with items sorted by id and votes by (user, item index)."""
    items = items.sort_by("item")
    block = {
        name: items[name].to_numpy()
        for name in items.column_names
        if name not in _BLOCK_KEYS
    }
    item_idx = np.searchsorted(block["item"], votes["item"].to_numpy())
    user_ids, user_idx, degree = np.unique(
        votes["user_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.argsort(user_idx * len(items) + item_idx)
    weight = votes["weight"].to_numpy()[order]
    user_deltas = np.diff(user_ids, prepend=0)
    block |= {
        "user_gaps": user_deltas,
        "degree": degree,
        "number": item_idx[order],
        "weight": weight,
    }
    return pa.table(
        {
            "n_shards": items["n_shards"][:1],
            "block": items["block"][:1],
            "shard": items["shard"][:1],
            "most_users": [int(block["audience"].max())],
            "fewest_needed": [int(block["min_common"].min())],
            "data": [pa.compress(to_bytes(block), _CODEC, asbytes=True)],
        }
    )


def _unpack_block(data: pa.BinaryScalar) -> Columns:
    """Deserialize a packed block and decode its delta-encoded user ids into ``users``."""
    block = from_bytes(pa.input_stream(data.as_buffer(), _CODEC).read())
    return block | {"users": np.cumsum(block["user_gaps"], dtype=int)}


def _build_tiles(blocks: DataFrame, per_item: bool) -> DataFrame:
    """Cross join the blocks into tiles, skipping those whose audiences are too small for a pair.

    Each partition holds one block ``a`` and one strip. A regular block is also paired with itself
    and, if ``per_item`` is set, with the other regular blocks in both directions.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    strips = blocks.coalesce(max(_MIN_STRIPS, math.isqrt(n_cores)))
    is_upper_triangle = "(a.n_shards, a.block) < (b.n_shards, b.block)"
    is_whole = "a.n_shards = 1 AND b.n_shards = 1"
    is_diagonal = f"{is_whole} AND a.block = b.block"
    # Spark streams the left side of this join and buffers one partition of the right in memory.
    return (
        strips.alias("b")
        .crossJoin(blocks.alias("a").hint("shuffle_replicate_nl"))
        .filter(f"{is_upper_triangle} OR ({is_whole if per_item else is_diagonal})")
        .filter("a.most_users >= b.fewest_needed AND b.most_users >= a.fewest_needed")
        .selectExpr(
            "concat_ws(' ', a.n_shards, a.block, a.shard) AS name",
            "a.data",
            f"if({is_diagonal}, NULL, b.data) AS other",
            f"{is_whole} AS is_whole",
        )
    )


def _multiply_tiles(
    tiles: Iterable[pa.RecordBatch], dense_users: list[int], best: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the tiles' item pairs, pruned across all tiles to each item's top ``best`` if set.

    A shard holds only some of a pair's users, so its pairs are partial and are returned unpruned.
    """
    row_blocks: dict[str, _RowBlock] = {}
    for batch in tiles:
        for block_key, row_data, col_data, is_whole in zip(*batch.columns, strict=True):
            block_key = block_key.as_py()
            is_whole = is_whole.as_py()
            if block_key not in row_blocks:
                row_blocks[block_key] = _RowBlock(
                    _unpack_block(row_data), dense_users, best
                )
            row_block = row_blocks[block_key]
            col_block = (
                _unpack_block(col_data) if col_data.is_valid else row_block.block
            )
            for pairs in row_block.times(col_block, is_whole):
                if best and is_whole:
                    row_block.offer(pairs)
                else:
                    yield row_block.as_batch(pairs, is_whole)
    for row_block in row_blocks.values():
        if row_block.candidates:
            yield row_block.as_batch(row_block.thinned(), is_whole=True)


class _RowBlock:
    """A tile's left operand: a block's votes sorted by item, plus its items' top-k ``candidates``.

    Pairs are stored as parallel arrays, where ``row`` is the item's index within this block.
    """

    def __init__(self, block: Columns, dense_users: list[int], best: int | None):
        self.block, self.best = block, best
        self.item, order = _sort_with_indices(block["number"].astype(int))
        self.user = np.repeat(np.arange(len(block["users"])), block["degree"])[order]
        self.is_sparse = ~np.isin(block["users"], dense_users)[self.user]
        self.sparse_weight = self.is_sparse * block["weight"][order].astype(float)
        self.candidates, self.n_unthinned = [], 0
        self.score_needed = np.full(len(block["item"]), -np.inf)

    def times(self, col_block: Columns, is_whole: bool) -> Iterator[Columns]:
        """Multiply by ``col_block`` and yield the item pairs in batches of complete rows.

        ``col_block`` is sorted by user, so each vote here matches one contiguous run of its votes.
        """
        user_ids = self.block["users"]
        positions = np.searchsorted(col_block["users"], user_ids)
        user_starts = np.append(0, np.cumsum(col_block["degree"], dtype=int))[positions]
        is_shared = np.append(col_block["users"], 0)[positions] == user_ids
        user_lengths = np.append(col_block["degree"], 0)[positions] * is_shared
        votes = np.flatnonzero((user_lengths > 0)[self.user])
        user_idx = self.user[votes]
        starts = user_starts[user_idx]
        lengths = user_lengths[user_idx]

        row_starts = run_starts(self.item[votes])
        batch_ids = (np.cumsum(lengths) - lengths)[row_starts] // _PRODUCTS_PER_BATCH
        batch_bounds = [*row_starts[run_starts(batch_ids)], len(votes)]
        for batch in itertools.starmap(slice, itertools.pairwise(batch_bounds)):
            pairs = self._multiply(
                votes[batch], starts[batch], lengths[batch], col_block, is_whole
            )
            if len(pairs["row"]):
                yield pairs

    def offer(self, pairs: Columns) -> None:
        """Buffer the pairs that can still make their row's top k."""
        score = np.floor((pairs["sparse_cosine"] + pairs["dense_cosine"]) * 1e6 + 0.5)
        # Overflowing weights produce NaN, which Spark rounds to zero.
        score = np.nan_to_num(score)
        pairs = taken(
            pairs | {"score": score}, score >= self.score_needed[pairs["row"]]
        )
        self.candidates.append(pairs)
        self.n_unthinned += len(pairs["row"])
        if self.n_unthinned > self.best * len(self.score_needed) / 2:
            self.candidates, self.n_unthinned = [self.thinned()], 0

    def thinned(self) -> Columns:
        """Return each row's top-k candidates and set its score threshold to the k-th score."""
        pairs = stacked(self.candidates)
        order = np.lexsort((pairs["item_b"], -pairs["score"], pairs["row"]))
        row = pairs["row"][order]
        rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
        cutoff_idx = order[rank == self.best]
        self.score_needed[pairs["row"][cutoff_idx]] = pairs["score"][cutoff_idx]
        return taken(pairs, order[rank <= self.best])

    def as_batch(self, pairs: Columns, is_whole: bool) -> pa.RecordBatch:
        """Convert the pairs to a record batch matching ``_PARTIAL_PAIR_SCHEMA``."""
        row = pairs["row"]
        metric_cols = [
            "min_common",
            "n_sparse",
            "sparse_cosine",
            "n_dense",
            "dense_cosine",
        ]
        return pa.record_batch(
            {
                "item_a": self.block["item"][row].astype(int),
                "item_b": pairs["item_b"].astype(int),
                "audience_a": self.block["audience"][row].astype(int),
                "audience_b": pairs["audience_b"].astype(int),
                **{name: pairs[name] for name in metric_cols},
                "is_whole": np.full(len(row), is_whole),
            }
        )

    def _multiply(
        self,
        votes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        col_block: Columns,
        is_whole: bool,
    ) -> Columns:
        row_block = self.block
        n_cols = len(col_block["item"])
        dense_cols = [name for name in row_block if _DENSE_WEIGHT_PREFIX in name]
        row_vote_idx, col_vote_idx = _expand_runs(starts, lengths)
        cell = (self.item[votes] * n_cols)[row_vote_idx]
        cell += col_block["number"][col_vote_idx]
        cell, order = _sort_with_indices(cell)
        # Prune early: most pairs have too few products, even if they shared every dense user.
        min_products = (
            int(row_block["min_common"][self.item[votes]].min()) - len(dense_cols)
            if is_whole
            else 1
        )
        cell_starts, cell_sizes = _find_long_runs(cell, min_products)

        row, column = np.divmod(cell[cell_starts], n_cols)
        pair_idx, product = _expand_runs(cell_starts, cell_sizes)
        product = order[product]
        row_vote_idx = row_vote_idx[product]
        col_vote_idx = col_vote_idx[product]
        n_sparse = cell_sizes
        if dense_cols:
            n_sparse = np.bincount(
                pair_idx[self.is_sparse[votes][row_vote_idx]], minlength=len(row)
            )
        sparse_products = (
            self.sparse_weight[votes][row_vote_idx] * col_block["weight"][col_vote_idx]
        )
        sparse_dot = np.bincount(pair_idx, sparse_products, len(row))

        n_dense = np.zeros(len(row), int)
        dense_dot = np.zeros(len(row))
        for name in dense_cols:
            product = row_block[name][row].astype(float) * col_block[name][column]
            n_dense += ~np.isnan(product)
            dense_dot += np.nan_to_num(product)

        min_common = np.maximum(
            row_block["min_common"][row], col_block["min_common"][column]
        ).astype(int)
        if is_whole:
            keep_mask = n_sparse + n_dense >= min_common
        else:
            keep_mask = (
                np.minimum(row_block["audience"][row], col_block["audience"][column])
                >= min_common
            )
        if col_block is row_block:
            keep_mask &= row != column if self.best else row < column
        norms = row_block["norm"][row].astype(float) * col_block["norm"][column]
        pairs = {
            "row": row,
            "item_b": col_block["item"][column],
            "audience_b": col_block["audience"][column],
            "min_common": min_common,
            "n_sparse": n_sparse,
            "sparse_cosine": sparse_dot / norms,
            "n_dense": n_dense,
            "dense_cosine": dense_dot / norms,
        }
        return taken(pairs, keep_mask)


def _expand_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + length)`` into parallel arrays of run ids and indices."""
    run_ids = np.repeat(np.arange(len(starts)), lengths)
    indices = (starts - (np.cumsum(lengths) - lengths))[run_ids]
    indices += np.arange(len(run_ids))
    return run_ids, indices


def _find_long_runs(keys: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of at least ``min_length`` equal, sorted keys."""
    offset = max(min_length - 1, 0)
    shifted_keys = keys[offset:]
    match_idx = np.flatnonzero(keys[: len(shifted_keys)] == shifted_keys)
    starts = run_starts(keys[match_idx])
    return match_idx[starts], np.diff(starts, append=len(match_idx)) + offset


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices.

    Sorting values is much faster than ``argsort``, so indices are packed into the keys' low bits
    when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order
