"""Column expressions for titles, genre lists and title patterns."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character, four digits in parentheses, then only spaces or tabs until the end.
YEAR_SUFFIX = r"\p{IsWhite_Space}\(([0-9]{4})\)[\t\p{Zs}]*\z"

# Placeholder genre list for movies without genres, as normalized by ``fold``.
NO_GENRES = "(NO GENRES LISTED)"

# Accented uppercase letters in Latin-1 and Latin Extended-A, and their unaccented equivalents.
ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and unicodedata.normalize("NFD", letter) != letter
)
BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LETTERS
)


def fold(text: Column | str) -> Column:
    """Normalize text to a collation key that ignores case, accents and trailing spaces."""
    uppercased = F.upper(F.rtrim(text))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, uppercased).otherwise(
        F.translate(uppercased, ACCENTED_LETTERS, BASE_LETTERS)
    )


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate text to ``width`` characters, replacing null with the empty string."""
    return F.substring(F.coalesce(text, F.lit("")), 1, width)


def extract_release_year(title: Column | str) -> Column:
    """Extract the year from a title like ``Name (1994)``, or null if it has no year suffix."""
    return F.regexp_extract(title, YEAR_SUFFIX, 1).try_cast("smallint")


def strip_year_suffix(title: Column | str) -> Column:
    """Remove the title's year suffix, preserving other parentheses and whitespace."""
    return F.regexp_replace(title, YEAR_SUFFIX, "")


def split_genres(genres: Column | str) -> Column:
    """Split ``A|B|C`` into an array, preserving empty, padded and duplicate entries."""
    return F.split(genres, r"\|")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.rtrim(text) == ""


def tokenize_title(title: Column | str) -> Column:
    """Split a title into distinct normalized alphanumeric tokens, in any Unicode script."""
    return F.array_distinct(
        F.regexp_extract_all(fold(title), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def is_valid_pattern(pattern: Column) -> Column:
    """Check that the pattern compiles as a Java regex. A null pattern (no filter) is valid."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return pattern.isNull() | compiled.isNotNull()
