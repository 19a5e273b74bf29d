import zlib

import pytest

from reelrank.llm.language import (
    detect_language,
    train_language_dictionaries,
    filter_known_languages,
)
from reelrank.llm.queries import identify_languages
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    SYLLABLES,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

SCHEMA = "doc_id long, text string, lang string"
LABELLED_DOCS = [
    (n, generate_text(60, n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]


def answers(spark, texts, dictionaries) -> list[tuple]:
    predictions_df = documents(spark, texts).select(
        "doc_id", detect_language("text", dictionaries)
    )
    return [tuple(prediction) for _, prediction in collect_sorted_rows(predictions_df)]


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [*LABELLED_DOCS, (0, None, "xx"), (0, "a", None)]
    return train_language_dictionaries(spark.createDataFrame(rows, SCHEMA))


def test_classifies_held_out_sample_documents_accurately(spark, medium_dir):
    rows = by_id(identify_languages(spark, medium_dir))
    docs = read_table_rows(medium_dir, "documents")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows.values())
    test_set = [
        (rows[doc["doc_id"]], doc) for doc in docs if rows[doc["doc_id"]].held_out
    ]
    assert sum(row.lang_pred == doc["lang"] for row, doc in test_set) > 0.97 * len(
        test_set
    )
    assert sum(row.accepted for row, _ in test_set) > 0.97 * len(test_set)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    held_out_ids = {n for n, _, _ in LABELLED_DOCS if zlib.crc32(b"%d" % n) % 3 == 1}
    masked_docs = [
        (n, text, "xx" if n in held_out_ids else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    results = []
    for name, rows in (("true", LABELLED_DOCS), ("hidden", masked_docs)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            collect_sorted_rows(identify_languages(spark, f"{tmp_path}/{name}"))
        )
    assert results[0] == results[1]


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    mixed_text = (
        f"{generate_text(3000, 'a', 'en')} {generate_text(30_000, 'b', 'de').upper()}"
    )
    (lang, _, accepted), unknown = answers(
        spark, [mixed_text, "это другой язык"], dictionaries
    )
    assert (lang, accepted) == ("de", True)
    assert unknown[0] in SYLLABLES and not unknown[2]


def test_classifies_most_two_word_texts_correctly(spark, dictionaries):
    langs = [*SYLLABLES] * 30
    texts = [generate_text(2, f"short {n}", lang) for n, lang in enumerate(langs)]
    predicted = [lang for lang, _, _ in answers(spark, texts, dictionaries)]
    assert sum(map(str.__eq__, predicted, langs)) > 0.9 * len(langs)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert set(answers(spark, [None, "", " 12 ½ 😀 _"], dictionaries)) == {
        ("und", 0.0, False)
    }
    assert answers(spark, ["text"], {}) == [("und", 0.0, False)]


def test_single_language_is_scored_against_no_dictionary_baseline(spark):
    docs_df = documents(spark, [*(generate_text(80, n) for n in range(20)), None])
    assert filter_known_languages(docs_df).count() == 20
