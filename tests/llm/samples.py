"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ein ung keit ber ach pf tz ü ge zu lich".split(),
    "fr": "eau ou ment que é elle oi aux ier ç vi pa".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34 !!",
    "İ ß 😀 \x00 a\u00a0b",
    "x" * 70_000,
]


def generate_text(n_words: int, seed: object, lang: str = "en") -> str:
    """Generate ``n_words`` pseudo-words from the syllables of ``lang``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
