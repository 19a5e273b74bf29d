"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

The kinds of rule follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import WORD_PATTERN, sanitize_text

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on are as with be by at this from have".split(),
    *"der die das und den von zu mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par au sur avec".split(),
    *"el y los del se las por con no una su para es al".split(),
)

# Each ratio that a rule can name, with the two counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A count of ``text_counts`` or one of ``RATIOS``, and the inclusive bounds it must keep."""

    measure: str
    lowest: float = 0
    highest: float = float("inf")


PROSE_RULES = (
    QualityRule("n_words", lowest=50),
    QualityRule("mean_word_length", lowest=3, highest=10),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("stop_word_ratio", lowest=0.03),
    QualityRule("repeat_word_ratio", highest=0.5),
    QualityRule("capital_ratio", highest=0.4),
    QualityRule("non_letter_ratio", highest=0.3),
    QualityRule("dup_line_ratio", highest=0.3),
    QualityRule("bullet_line_ratio", highest=0.9),
    QualityRule("ellipsis_line_ratio", highest=0.3),
)


def evaluate_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """The ``text_counts`` of a whole text, with the measures of the rules that it ``failed``.

    A null text is an empty one, and a ratio of nothing to nothing is 0. The expression looks at
    its own row only, so repeated rows get equal answers and nothing is shuffled.
    """

    def judged(counts: Column) -> Column:
        broken = [
            F.when(
                ~_get_metric(counts, rule.measure).between(rule.lowest, rule.highest),
                rule.measure,
            )
            for rule in rules
        ]
        return counts.withField(
            "failed", F.array_compact(F.array(*broken).cast("array<string>"))
        )

    return _let(compute_text_counts(text, stop_words), judged)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """The rows, unchanged, whose ``text`` breaks no rule."""
    return docs.filter(F.size(evaluate_quality("text", rules)["failed"]) == 0)


def compute_text_counts(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """A struct of everything that the rules count in a text.

    Words are parted by ASCII white space, and lines by line feeds. Only lines with a word count,
    and ``n_dup_lines`` are those equal to an earlier one. ``n_repeat_words`` are the words in any
    run of three that the text has more than once. Characters are code points.
    """
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def counted(whole: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_forms))),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(whole, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split(whole: Column) -> Column:
        parts = F.struct(
            F.regexp_extract_all(whole, F.lit(WORD_PATTERN), 0).alias("words"),
            F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        )
        return _let(parts, lambda part: counted(whole, part["words"], part["lines"]))

    return _let(sanitize_text(text), split)


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_ngram_words(words: Column, width: int = 3) -> Column:
    """Sorting brings equal runs together, so the cost is n log n in the number of words."""

    def run_at(start: Column) -> Column:
        run = F.concat_ws(" ", *(words[start + step] for step in range(width)))
        return F.struct(run.alias("run"), start.alias("start"))

    def covered(runs: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            before = F.get(runs, at - 1)
            after = F.get(runs, at + 1)
            return (each["run"] == before["run"]) | (each["run"] == after["run"])

        starts = F.filter(runs, has_twin)["start"]
        places = F.transform(
            starts, lambda start: F.sequence(start, start + (width - 1))
        )
        return F.size(F.array_distinct(F.flatten(places)))

    ordered = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - width), run_at)
    )
    return F.when(F.size(words) > width, _let(ordered, covered)).otherwise(0)


def _get_metric(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    part, whole = RATIOS[name]
    return counts[part] / F.greatest(counts[whole], F.lit(1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body mentions it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
