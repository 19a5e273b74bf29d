"""Size-bounded stratified sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordered import top_n

_HASH_RANGE = 1 << 62
# Pre-filter by hash to about this multiple of the sample size to keep the shuffle small.
_OVERSAMPLING_FACTOR = 3


def sample_by_label(
    df: DataFrame, value: Column, sample_hash: Column, per_label: int, max_labels: int
) -> dict[str, list]:
    """Sample up to ``per_label`` rows per ``label`` and return their distinct values.

    Labels are ordered by descending frequency. The rows with the lowest 64-bit ``sample_hash`` are
    selected, so the result does not depend on row order or partitioning. Rows with a null label or
    value are excluded.

    Raises:
        ValueError: If there are more than ``max_labels`` labels. This bounds the total sample size.
    """
    label = F.col("label").cast("string").alias("label")
    df = df.dropna(subset="label")
    counts = (
        df.groupBy(label).count().orderBy(F.desc("count"), "label").take(max_labels + 1)
    )
    if len(counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    if not counts:
        return {}
    thresholds = [
        (name, min(_OVERSAMPLING_FACTOR * per_label * _HASH_RANGE // n, _HASH_RANGE))
        for name, n in counts
    ]
    threshold = F.create_map(*(F.lit(item) for pair in thresholds for item in pair))[
        F.col("label")
    ]
    hashed = df.select(
        label,
        value.alias("value"),
        F.pmod(sample_hash, F.lit(_HASH_RANGE)).alias("draw"),
    )
    candidates = hashed.filter((F.col("draw") < threshold) & F.col("value").isNotNull())
    samples = {name: set() for name, _ in counts}
    for row in top_n(candidates, ["label"], ["draw", "value"], per_label).collect():
        samples[row.label].add(row.value)
    return {name: sorted(values) for name, values in samples.items() if values}
