import random
from collections import Counter

from reelrank.llm.quality import QualityRule, filter_by_quality, evaluate_quality
from reelrank.llm.queries import apply_quality_rules
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference_in_single_projection(spark, tmp_path):
    rng = random.Random(5)
    fragments = ["a ", "A ", "b\n", "\n", "\r\n", "😀#", "<é> ", "\t", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    boundary_texts = [
        " ".join(["x"] * n + [f"w{n}" for n in range(100 - n)]) for n in (50, 51)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a",
        "a a a a",
        generate_text(200_000, "long"),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = apply_quality_rules(spark, str(tmp_path))
    rows = by_id(result_df)
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    plan = get_physical_plan(result_df)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )


def test_each_low_quality_text_fails_only_its_rule(spark):
    lines = [f"the {generate_text(9, n)}" for n in range(10)]
    valid_text = "\n".join(lines)
    failing_texts = {
        "symbol_ratio": valid_text.replace("the ", "the #&"),
        "stop_word_ratio": generate_text(100, 1),
        "capital_ratio": valid_text.upper().replace("THE ", "the "),
        "non_letter_ratio": " ".join(f"the {n}000" for n in range(50)),
        "mean_word_length": " ".join(
            f"the {generate_text(6, n).replace(' ', '')}" for n in range(50)
        ),
        "dup_line_ratio": valid_text
        + "".join(f"\nmenu\nitem{n}\nmenu" for n in range(5)),
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "… \n".join(lines),
    }
    result_df = documents(spark, [valid_text, *failing_texts.values()]).select(
        "doc_id", evaluate_quality("text").failed
    )
    assert [failed for _, failed in collect_sorted_rows(result_df)] == [
        [],
        *([name] for name in failing_texts),
    ]


def test_custom_rules_replace_defaults(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", None])
    assert collect_sorted_rows(
        filter_by_quality(docs_df, [QualityRule("n_words", 1, 2)]), "doc_id"
    ) == [(0,), (1,)]
    assert filter_by_quality(docs_df, []).count() == 4


def test_quality_filter_agrees_with_sample_labels(spark, medium_dir):
    rows = by_id(apply_quality_rules(spark, medium_dir))
    labels = read_table_rows(medium_dir, "labels")
    labels = [label for label in labels if rows[label["doc_id"]].n_words >= 50]
    for quality in (0, 1):
        kept_flags = [
            rows[label["doc_id"]].kept
            for label in labels
            if label["quality"] == quality
        ]
        assert abs(sum(kept_flags) / len(kept_flags) - quality) < 0.1
