"""Corpus operators exposed as (spark, data_dir) jobs that return a result for every input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import id_column, read_table, row_key
from reelrank.llm.decontamination import LEAKS_TYPE, find_leaks
from reelrank.llm.extraction import train_block_classifier, extract_main_text
from reelrank.llm.language import detect_language, train_language_dictionaries
from reelrank.llm.minhash import MinHashConfig
from reelrank.llm.mixing import plan_mix
from reelrank.llm.near_duplicates import cluster_near_duplicates
from reelrank.llm.quality import evaluate_quality
from reelrank.llm.repeated_passages import remove_repeated_passages
from reelrank.llm.stages import write_token_ids
from reelrank.llm.warc import extract_archived_pages, read_warc, write_warc
from reelrank.workspace import new_scratch_path

# DuckDB reference query for the output of ``archive_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM linked
"""


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in its first document.

    ``repeated_words`` counts the words a document shares with any other document, and
    ``removed_words`` counts the words removed from it.
    """

    def count_span_words(spans: Column) -> Column:
        return F.aggregate(
            spans, F.lit(0).cast("long"), lambda total, span: total + span.n_words
        )

    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        count_span_words(F.col("spans")).alias("repeated_words"),
        count_span_words(F.filter("spans", lambda span: span.removed)).alias(
            "removed_words"
        ),
        "spans",
        "text",
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for contamination and list the ``benchmark`` items it leaks."""
    docs = read_table(spark, data_dir, "documents")
    doc_leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks = F.coalesce("leaks", F.array().cast(LEAKS_TYPE))
    return (
        docs.select(row_key(docs).alias("key"))
        .join(doc_leaks, "key", "left")
        .select(
            "key.doc_id",
            (F.size(leaks) > 0).alias("contaminated"),
            F.size(leaks).cast("long").alias("n_items"),
            leaks.alias("leaks"),
        )
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_warc(pages, output_dir or new_scratch_path(spark, "warc"))
    return extract_archived_pages(read_warc(archives, strict=True)).drop("url", "html")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    text = extract_main_text("html", train_block_classifier(pages))
    texts = pages.select(
        id_column("page_id"), F.col("url").cast("string"), text.alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return a summary of each document."""
    return write_token_ids(
        spark, read_table(spark, data_dir, "documents"), data_dir, output_dir
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively, linking pairs that share 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHashConfig(shingle_words=2))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``taken`` from each document by the default mix, with repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and list the prose rules it ``failed``.

    ``base_failed`` flags documents that are too short or highly repetitive.
    """
    docs = read_table(spark, data_dir, "documents")
    evaluated = docs.select(
        id_column(), evaluate_quality("text").alias("quality")
    ).select("doc_id", "quality.*")
    return evaluated.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        F.arrays_overlap("failed", F.lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        (F.size("failed") == 0).alias("kept"),
        F.array_join("failed", ",").alias("failed"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of documents ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    language = detect_language(
        "text", train_language_dictionaries(docs.filter(~held_out))
    )
    return docs.select(
        id_column(), held_out.alias("held_out"), language.alias("language")
    ).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.accepted",
    )
