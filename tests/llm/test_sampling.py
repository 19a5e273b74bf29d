import pytest
from pyspark.sql import functions as F

from reelrank.llm.sampling import sample_by_label


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 3, "rare").when(F.col("id") > 9, "common")
    labeled_df = spark.range(5000).withColumn("label", label)
    sample, repartitioned_sample = (
        sample_by_label(df, F.col("id"), F.xxhash64("id"), per_label=50, max_labels=2)
        for df in (labeled_df, labeled_df.repartition(7))
    )
    assert sample == repartitioned_sample and list(sample) == ["common", "rare"]
    assert len(sample["common"]) == 50 and sample["rare"] == [0, 1, 2]
    with pytest.raises(ValueError, match="labels"):
        sample_by_label(
            labeled_df, F.col("id"), F.xxhash64("id"), per_label=50, max_labels=1
        )
