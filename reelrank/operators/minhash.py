"""Find item pairs with highly similar audiences, at a cost linear in the number of votes.

Uses MinHash with LSH banding, from Broder, "On the resemblance and containment of documents"
(1997). Under a random permutation of users, two audiences have the same first user with probability
equal to their Jaccard similarity (*overlap*). Items that match on both hashes of any *band* become
candidates, whose common users are then counted exactly. A pair can therefore be missed, but the
reported counts are always exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cooccurrence import find_dense_users
from reelrank.operators.skew import Lookup, Salting, lookup_join, repartition_with_salt
from reelrank.workspace import checkpointed, stored

# False negative rate for a pair right at the overlap threshold. It drops quickly above that.
MAX_MISS_RATE = 0.012

# Candidates whose estimated overlap is this many standard errors below the threshold are pruned.
_STANDARD_ERRORS = 3.5
# Fraction of bucket members sampled to detect the buckets that need more than one task.
_SIZING_SAMPLE_FRACTION = 0.02
# Shuffling and sorting a row costs roughly as much as comparing this many pairs.
_COMPARISONS_PER_ROW = 10
# With many more aggregates than this, Spark's generated code is too large to compile.
_HASHES_PER_ROW = 24
# A sketch packs the low bits of each hash into 64-bit words, with a guard bit above each field.
_SKETCH_BITS = 6
_SKETCH_SHIFTS = range(0, 63 - _SKETCH_BITS, _SKETCH_BITS + 1)


def find_likely_overlaps(
    votes: DataFrame, min_overlap: float, min_audience: int
) -> DataFrame:
    """Return nearly all pairs with Jaccard similarity >= ``min_overlap``, plus some false positives.

    Args:
        votes: Distinct (user_id, item) rows. Scanned multiple times.
        min_overlap: Jaccard similarity threshold, between 0 and 1 exclusive.
        min_audience: Items with fewer users are not compared.

    Returns:
        (item_a, item_b, audience_a, audience_b, n_common), with ``item_a < item_b``.
    """
    if not 0 < min_overlap < 1:
        raise ValueError(f"min_overlap must lie between 0 and 1: {min_overlap}")
    # A user in most audiences would make most items candidates. Exclude such users from candidate
    # generation, as qualifying pairs share other users too, but include them in the exact counts.
    dense_users = find_dense_users(votes, math.floor(min_overlap * min_audience) - 1)
    adjusted_overlap = _adjust_min_overlap(len(dense_users), min_overlap, min_audience)
    n_bands = math.ceil(math.log(MAX_MISS_RATE) / math.log(1 - adjusted_overlap**2))
    eligible_items = (
        votes.groupBy("item")
        .count()
        .filter(F.col("count") >= min_audience)
        .select("item")
    )
    eligible_votes = stored(lookup_join(votes, eligible_items, ["item"], "left_semi"))
    signatures = stored(_compute_signatures(eligible_votes, dense_users, 2 * n_bands))
    candidates = _find_lsh_candidates(signatures, n_bands, min_overlap)
    return _count_common_users(
        _prune_candidates(candidates, signatures, 2 * n_bands, adjusted_overlap), votes
    )


def _adjust_min_overlap(n_ignored: int, min_overlap: float, min_audience: int) -> float:
    """Return the minimum overlap of a qualifying pair once ``n_ignored`` of its users are excluded.

    The worst case is the smallest pair at the threshold, so banding and pruning are sized for it.
    """
    union_size = 2 * min_audience / (1 + min_overlap)
    return (
        (min_overlap * union_size - n_ignored) / (union_size - n_ignored)
        if n_ignored
        else min_overlap
    )


def _compute_signatures(
    votes: DataFrame, ignored_users: list[int], n_hashes: int
) -> DataFrame:
    """Compute each item's ``audience`` and MinHash ``signature`` (the minimum user hash per seed).

    A signature is much wider than a vote, so the votes are shuffled before they are aggregated.
    """
    masked_user_id = F.when(
        ~F.col("user_id").isin(ignored_users), F.col("user_id")
    ).alias("user_id")
    min_hashes_sql = ", ".join(
        f"min(hash(seed + {i}, user_id)) FILTER (WHERE user_id IS NOT NULL)"
        for i in range(_HASHES_PER_ROW)
    )
    signature_chunks = F.sort_array(F.collect_list(F.struct("seed", "part")))["part"]
    return (
        repartition_with_salt(votes.select("item", masked_user_id), ["item"])
        .withColumn("seed", F.explode(F.lit(list(range(0, n_hashes, _HASHES_PER_ROW)))))
        .groupBy("item", "seed")
        .agg(
            F.count("*").alias("audience"),
            F.expr(f"array({min_hashes_sql})").alias("part"),
        )
        .groupBy("item", "audience")
        .agg(F.slice(F.flatten(signature_chunks), 1, n_hashes).alias("signature"))
    )


def _find_lsh_candidates(
    signatures: DataFrame, n_bands: int, min_overlap: float
) -> DataFrame:
    """Return the distinct pairs that share an LSH bucket and have similar enough audience sizes.

    A bucket's cost is quadratic in its size, so large buckets are salted by cost, not by row count.
    """
    band = F.col("band")
    bucket = F.xxhash64(
        band, F.get("signature", 2 * band), F.get("signature", 2 * band + 1)
    )
    banded = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    buckets = banded.select(bucket.alias("bucket"), "item", "audience")
    sample_counts = (
        buckets.sample(_SIZING_SAMPLE_FRACTION, seed=1).groupBy("bucket").count()
    )
    bucket_size = F.col("count") / _SIZING_SAMPLE_FRACTION
    matches_per_row = (F.col("count") - 1) / _SIZING_SAMPLE_FRACTION
    bucket_costs = sample_counts.withColumn(
        "count", bucket_size * (1 + matches_per_row / _COMPARISONS_PER_ROW)
    )
    salting = Salting(bucket_costs, ["bucket"])
    salted_left = salting.split(buckets.toDF("bucket", "item_a", "audience_a"))
    audience_cols = "audience_a", "audience_b"
    return (
        salting.join(salted_left, buckets.toDF("bucket", "item_b", "audience_b"))
        .filter(F.col("item_a") < F.col("item_b"))
        .filter(F.least(*audience_cols) / F.greatest(*audience_cols) >= min_overlap)
        .select("item_a", "item_b")
        .distinct()
    )


def _prune_candidates(
    pairs: DataFrame, signatures: DataFrame, n_hashes: int, min_overlap: float
) -> DataFrame:
    """Keep the pairs whose full signatures are similar enough to justify an exact count.

    Candidates far outnumber items, so only the low bits of each hash are joined to them, following
    Li and König, "b-Bit minwise hashing" (2010). Equal hashes have equal low bits, so the truncation
    adds no false negatives.
    """
    low_bits_mask = (1 << _SKETCH_BITS) - 1
    field_mask = sum(low_bits_mask << shift for shift in _SKETCH_SHIFTS)
    guard_mask = sum((low_bits_mask + 1) << shift for shift in _SKETCH_SHIFTS)
    words_sql = ", ".join(
        " | ".join(
            f"shiftleft(signature[{i}] & {low_bits_mask}L, {shift})"
            for i, shift in zip(range(start, n_hashes), _SKETCH_SHIFTS)
        )
        for start in range(0, n_hashes, len(_SKETCH_SHIFTS))
    )
    sketches = Lookup(
        signatures.selectExpr("item", "audience", f"array({words_sql}) AS sketch")
    )
    pairs = stored(pairs)
    for side in ("a", "b"):
        pairs = sketches.join(pairs.withColumnRenamed(f"item_{side}", "item"), ["item"])
        renames = {name: f"{name}_{side}" for name in ("item", "audience", "sketch")}
        pairs = pairs.withColumnsRenamed(renames)
    # Adding an all-ones field to the XOR carries into the guard bit exactly when the hashes differ.
    mismatches_sql = f"zip_with(sketch_a, sketch_b, (a, b) -> bit_count(((a ^ b) + {field_mask}) & {guard_mask}))"
    match_rate = (
        F.expr(
            f"aggregate({mismatches_sql}, {n_hashes}, (n, differing) -> n - differing)"
        )
        / n_hashes
    )
    standard_error = math.sqrt(min_overlap * (1 - min_overlap) / n_hashes)
    likely_pairs = pairs.filter(
        match_rate >= min_overlap - _STANDARD_ERRORS * standard_error
    )
    return checkpointed(
        likely_pairs.select("item_a", "item_b", "audience_a", "audience_b")
    )


def _count_common_users(pairs: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the exact ``n_common``, using only the votes of items that appear in a pair."""
    paired_items = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()
    votes = stored(
        lookup_join(votes, paired_items, ["item"], "left_semi").select(
            "item", "user_id"
        )
    )
    return (
        lookup_join(votes.toDF("item_a", "user_id"), pairs, ["item_a"])
        .join(votes.toDF("item_b", "user_id"), ["item_b", "user_id"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_common"))
    )
