"""Near-duplicate document clustering using MinHash LSH and exact pair verification.

1. Documents with identical shingle sets are deduplicated.
2. Each LSH bucket with multiple sets is assigned to its minimum id, the *leader*. A document is
   then shuffled once per leader instead of once per band, and candidate pairs are never
   materialized as rows.
3. Each task processes size-bounded *tiles*. It verifies the pairs that share a bucket and are not
   yet connected, and emits only the edges that merge components.
4. A leader's group that is too large for one tile is split across several, which usually connects
   almost all of it. Pairs that remain disconnected are compared in a second pass of tiles, so no
   edge is missed.

Shingle sets, buckets, leaders and components can all be heavily skewed. They are partially
aggregated within each task first, then joined back using broadcast or salted lookup joins.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    chunk_slices,
    equal_key_slices,
    make_text_udf,
    rebatch_by_key,
)
from reelrank.llm.corpus import id_column, sanitize_text
from reelrank.llm.id_sets import IdSet
from reelrank.llm.minhash import SKETCH_TYPE, ExactTest, MinHashConfig, SequentialTest
from reelrank.operators.components import connected_components
from reelrank.operators.skew import Lookup, lookup_join
from reelrank.session import get_shuffle_partitions
from reelrank.workspace import materialize_with_metrics, stored

# A document with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_SLOT = 2000
# Smaller blocks would balance the load better, but produce too many block pairs (tiles).
_MIN_BLOCK_DOCS = 100


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), block_docs: int = 1024
) -> DataFrame:
    """Return doc_id, n_shingles and the near-duplicate cluster of every row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Every edge is verified against the full shingle sets. ``block_docs``
    limits the work per task and does not affect the result.

    A text that is null or has no words forms a singleton cluster. So does a row with a null id,
    whose ``component_id`` is null. Rows that share an id are treated as one document, and all of
    them are returned.
    """
    texts = docs.select(id_column(), sanitize_text().alias("text"))
    sketch = make_text_udf(config.sketches, SKETCH_TYPE)("text")
    sketches = stored(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = stored(_find_exact_duplicates(valid_sketches))
    unique_sketches = IdSet(exact_duplicates).drop(valid_sketches)
    assignments, metrics = materialize_with_metrics(
        _assign_to_leaders(unique_sketches),
        stored,
        places=F.zeroifnull(F.sum("places")),
    )
    half_partition_size = metrics.places // (
        2 * get_shuffle_partitions(docs.sparkSession)
    )
    block_docs = min(block_docs, max(half_partition_size, _MIN_BLOCK_DOCS))
    components = _find_connected_components(assignments, texts, config, block_docs)

    rows = sketches.select("doc_id", "n_shingles").join(
        exact_duplicates, "doc_id", "left"
    )
    rows = rows.withColumn("node", F.nvl("original", "doc_id"))
    rows = lookup_join(rows, components, ["node"], "left")
    component = F.coalesce("component", "node")
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def remove_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the minimum-id row, with all columns, of each cluster from ``cluster_near_duplicates``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    clusters = cluster_near_duplicates(docs, config).dropna(subset="doc_id")
    ids = clusters.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    ids, metrics = materialize_with_metrics(
        ids.filter(~F.col("kept") | (F.col("n_rows") > 1)),
        stored,
        repeats=F.some("kept"),
    )
    unique_docs = IdSet(ids).drop(docs)
    if not metrics.repeats:
        return unique_docs
    duplicate_id_docs = IdSet(ids.filter("kept")).keep(docs)
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct(docs["*"]), sanitize_text()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each doc_id that duplicates a lower id's shingle set to the minimum id, ``original``."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_sets = id_ranges.filter(F.col("original") < F.col("last")).drop("last")
    members = lookup_join(
        sketches.select("doc_id", "fingerprint"), duplicate_sets, ["fingerprint"]
    )
    duplicates = members.filter(F.col("doc_id") > F.col("original"))
    return duplicates.groupBy("doc_id").agg(F.min("original").alias("original"))


def _assign_to_leaders(sketches: DataFrame) -> DataFrame:
    """Return one row per leader and document, with a bitmask of the ``bands`` they share."""
    n_slots = F.greatest(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(1)
    ).cast("int")
    entries = sketches.select(
        "doc_id",
        n_slots.alias("places"),
        F.posexplode("buckets").alias("band", "bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_docs")
    )
    shared_buckets = buckets.filter(F.col("n_docs") > 1).drop("n_docs")
    grouped = lookup_join(entries, shared_buckets, ["bucket"]).groupBy(
        "leader", "doc_id"
    )
    band_mask = F.bit_or(F.expr("shiftleft(1L, band % 64)"))
    return grouped.agg(band_mask.alias("bands"), F.max("places").alias("places"))


def _find_connected_components(
    assignments: DataFrame, texts: DataFrame, config: MinHashConfig, block_docs: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified edge."""
    candidates = stored(IdSet(assignments).keep(texts).distinct())

    block_counts = _count_blocks(assignments, ["leader"], block_docs).filter(
        F.col("n_blocks") > 1
    )
    block_counts, skew_metrics = materialize_with_metrics(
        block_counts, stored, n_leaders=F.count("*")
    )
    skewed_leaders = Lookup(block_counts)
    with_block_counts = skewed_leaders.join(assignments, ["leader"], "left").fillna(
        1, ["n_blocks"]
    )
    hashed_block = F.array(F.pmod(F.xxhash64("leader", "doc_id"), "n_blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        hashed_block
    )
    tiles = with_block_counts.withColumn("block", F.explode(blocks)).withColumns(
        {"tile": F.xxhash64("leader", "block"), "component": F.col("doc_id")}
    )
    components = stored(connected_components(_links(tiles, candidates, config)))
    if not skew_metrics.n_leaders:
        return components

    skewed_groups = _merge_candidate_groups(
        stored(skewed_leaders.join(assignments, ["leader"])), block_docs
    )
    labeled = skewed_groups.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = stored(labeled.withColumn("component", F.coalesce("component", "doc_id")))
    remaining_edges = _links(
        _build_remaining_tiles(labeled, block_docs), candidates, config
    )
    return connected_components(components.union(remaining_edges))


def _merge_candidate_groups(assignments: DataFrame, block_docs: int) -> DataFrame:
    """Merge each leader's group into that of its own leader if this reduces the number of pairs.

    Merging helps when groups overlap heavily, as the same pairs would otherwise be compared once
    per group.
    """
    leaders = assignments.filter(F.col("doc_id") == F.col("leader")).select("doc_id")
    parents = assignments.join(leaders, "doc_id").groupBy("doc_id").agg(F.min("leader"))
    with_parents = lookup_join(assignments, parents.toDF("leader", "head"), ["leader"])
    n_slots = F.max("places").alias("places")
    merged = with_parents.groupBy("head", "doc_id").agg(
        n_slots, F.sum("n_blocks").alias("n_blocks")
    )
    should_merge = F.sum("places") ** 2 / block_docs < F.sum(
        F.col("places") * F.col("n_blocks")
    )
    flagged = lookup_join(
        with_parents, merged.groupBy("head").agg(should_merge.alias("pays")), ["head"]
    )
    leader = (
        F.when(F.col("pays"), F.col("head")).otherwise(F.col("leader")).alias("leader")
    )
    return flagged.groupBy(leader, "doc_id").agg(
        F.bit_or("bands").alias("bands"), n_slots
    )


def _count_blocks(
    assignments: DataFrame, keys: list[str], block_docs: int
) -> DataFrame:
    return assignments.groupBy(*keys).agg(
        F.ceil(F.sum("places") / block_docs).alias("n_blocks")
    )


def _build_remaining_tiles(assignments: DataFrame, block_docs: int) -> DataFrame:
    """Build two-block tiles that cover every unconnected pair in each leader's group.

    A component that spans multiple blocks gets its own *pool*, whose blocks need not be compared
    with each other. All smaller components of a leader share one mixed pool.
    """
    keys = ["leader", "component"]
    large_components = _count_blocks(assignments, keys, block_docs).filter(
        F.col("n_blocks") > 1
    )
    is_mixed = F.col("n_blocks").isNull()
    pool = F.xxhash64("leader", is_mixed, F.when(~is_mixed, F.col("component")))
    pooled = lookup_join(assignments, large_components, keys, "left")
    pooled = pooled.withColumns({"pool": pool, "is_mixed": is_mixed}).drop("n_blocks")
    pools = stored(_count_blocks(pooled, ["leader", "pool", "is_mixed"], block_docs))

    block_indices = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    block_ids = F.transform(block_indices, lambda index: F.xxhash64("pool", index))
    pool_blocks = pools.select("leader", "pool", "is_mixed", block_ids.alias("blocks"))
    block_pairs = (
        pool_blocks.join(
            pool_blocks.drop("is_mixed").toDF("leader", "other_pool", "partners"),
            "leader",
        )
        .filter(F.col("is_mixed") | (F.col("pool") != F.col("other_pool")))
        .select(F.explode("blocks").alias("block"), "partners")
    )
    block_id = F.xxhash64("pool", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    with_block_counts = lookup_join(pooled, pools.select("pool", "n_blocks"), ["pool"])
    paired = with_block_counts.withColumn("block", block_id).join(block_pairs, "block")
    paired = paired.withColumn("partner", F.explode("partners"))
    return paired.withColumn(
        "tile", F.xxhash64(F.sort_array(F.array("block", "partner")))
    )


def _links(tiles: DataFrame, texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return edges between components that are connected by a verified pair in any tile."""
    min_agreements = config.fewest_agreements()

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            text_column = batch["text"]
            shingle_sets = [
                shingles
                for chunk in chunk_slices(text_column)
                for shingles in config.shingle_sets(text_column[chunk])
            ]
            prefilter = SequentialTest(shingle_sets, min_agreements)
            old_labels = batch["component"].to_numpy()
            bands = batch["bands"].to_numpy()
            blocks = batch["block"].to_numpy()
            new_labels = old_labels.copy()
            for tile in equal_key_slices(batch["tile"].to_numpy()):
                labels = new_labels[tile]
                exact_test = ExactTest(shingle_sets[tile], config.percent)
                for row, candidates in _iter_candidate_pairs(
                    labels, bands[tile], blocks[tile]
                ):
                    likely_matches = prefilter.survivors(
                        tile.start + row, tile.start + candidates
                    )
                    for label in set(
                        labels[
                            exact_test.confirmed(row, likely_matches - tile.start)
                        ].tolist()
                    ):
                        labels[labels == label] = labels[row]
            changed = old_labels != new_labels
            yield pa.record_batch(
                {"node": old_labels[changed], "component": new_labels[changed]}
            )

    rows = tiles.select("tile", "block", "doc_id", "component", "bands").join(
        texts, "doc_id"
    )
    rows = rows.drop("doc_id").repartition(
        get_shuffle_partitions(texts.sparkSession), "tile"
    )
    return rows.sortWithinPartitions("tile").mapInArrow(
        find_edges, "node long, component long"
    )


def _iter_candidate_pairs(
    labels: np.ndarray, bands: np.ndarray, blocks: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row of a tile with the later rows that share a band but not its current label.

    In a two-block tile, only cross-block pairs are candidates.
    """
    has_one_block = (blocks == blocks[0]).all()
    for row in range(len(labels) - 1):
        is_candidate = (labels[row:] != labels[row]) & (bands[row:] & bands[row] != 0)
        is_candidate &= has_one_block | (blocks[row:] != blocks[row])
        if len(offsets := np.flatnonzero(is_candidate)):
            yield row, row + offsets
