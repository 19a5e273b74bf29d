"""Convert raw documents into token files for training. Entry point: ``run(spark, data_dir)``.

Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the next
stage, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import stages
from reelrank.llm.corpus import read_table
from reelrank.workspace import stored

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_sources),
    ("token_output", stages.write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per document written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
