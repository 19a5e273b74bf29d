"""Tests for the end-to-end pipeline, and for every job and stage on edge-case inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm.__main__ import jobs, main
from reelrank.workspace import stored
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, edited, generate_text

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size unit copies kept component row score spans leaks start payload digest".split()
BENCHMARK_ITEM = generate_text(30, "item")


def write_corpus(spark, data_dir, docs: list[tuple], items: list[tuple]) -> str:
    pages = [(doc_id, source, text) for doc_id, text, _, source, _ in docs]
    for name, rows, schema in (
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("pages", pages, "page_id long, url string, html string"),
        ("benchmark", items, "item_id long, text string"),
    ):
        df = spark.createDataFrame(rows, schema).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
        )
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward_corpus(spark, tmp_path_factory, request) -> tuple[str, int]:
    """Return a data directory and the row count shared by its documents and pages tables."""
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        generate_text(80, 1),
        generate_text(80, 1),
        generate_text(30_000, 2),
    ]
    langs, sources = ["en", None], [None, "a", "b"]
    docs = [
        (n, text, langs[n % 2], sources[n % 3], None) for n, text in enumerate(texts)
    ]
    docs += [
        *docs[-4:],
        (None, generate_text(80, 1), "en", "a", 1),
        (None,) * 5,
        (1, BENCHMARK_ITEM, "de", "b", 2),
    ]
    items = [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None), (2, "")]
    docs, items = (docs, items) if request.param == "odd" else ([], [])
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, items), len(
        docs
    )


@pytest.mark.parametrize("job", jobs())
def test_every_job_preserves_row_count(spark, awkward_corpus, out, job):
    data_dir, n_rows = awkward_corpus
    main([job, data_dir, out], spark)
    assert spark.read.parquet(out).count() == n_rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_return_subset_of_input_rows(spark, awkward_corpus, name, stage):
    data_dir, n_rows = awkward_corpus
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    rows = set(result_df.collect())
    assert result_df.dtypes == docs_df.dtypes and rows <= set(docs_df.collect())
    assert bool(rows) == bool(n_rows)


def test_each_stage_applies_to_previous_stage_output(spark, tmp_path):
    langs = ["en", "de"] * 30
    clean_rows = [
        (n, generate_text(200, n, lang), lang, f"s{n % 3}", 0)
        for n, lang in enumerate(langs)
    ]
    bad_texts = [
        "1234 ...",
        edited(clean_rows[0][1], 1, 1),
        f"{generate_text(90, 'x')} {BENCHMARK_ITEM}",
    ]
    rows = clean_rows + [
        (doc_id, text, "en", "s0", 0) for doc_id, text in enumerate(bad_texts, 100)
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, BENCHMARK_ITEM)])

    docs_df, id_counts = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert id_counts[:3] == [
        Counter([*range(60), *remaining]) for remaining in ([101, 102], [102], [])
    ]
    assert id_counts[3].total() == pytest.approx(90, abs=1) and set(
        id_counts[3].values()
    ) == {1, 2}
    assert (
        Counter(row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect())
        == id_counts[3]
    )
