"""Corpus table reader, and column helpers that work regardless of any extra columns.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.inputs import input_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, keeping all of its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def id_column(name: str = "doc_id") -> Column:
    """Return the named ID column cast to bigint."""
    return F.col(name).cast("long").alias(name)


def row_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from the document ID and a hash of the text."""
    text_hash = F.xxhash64(sanitize_text(docs["text"]))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )
