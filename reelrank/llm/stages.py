"""Corpus pipeline stages. Each takes (spark, docs, data_dir) and returns the next ``docs``.

Every stage except the last returns input rows with all columns unchanged. See the operator each
stage calls for how it handles nulls, duplicate rows and empty input.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import read_table
from reelrank.llm.decontamination import decontaminate
from reelrank.llm.language import filter_known_languages
from reelrank.llm.mixing import build_mix
from reelrank.llm.near_duplicates import remove_near_duplicates
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.workspace import new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one labelled language."""
    return filter_known_languages(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping one lowest-id row."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table in ``data_dir``."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document keeps its id and appears up to twice."""
    return build_mix(docs)


def write_token_ids(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token files, then read back each document's offset, length and checksum.

    Files are written to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. The tokenizer is loaded from ``tokenizer_dir``, which defaults to the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    manifest = write_token_files(
        docs, output_dir or new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return read_token_files(manifest, with_ids=False)
