"""String expressions for trimming, case and accent folding, and pattern profiling."""

import functools
import sys
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# Zero or more of those characters, for regexes that skip leading and trailing whitespace.
SPACES_PATTERN = r"\p{IsWhite_Space}*+"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Fast path: most strings start and end in visible ASCII, and checking is far cheaper than a trim.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_in(text: Column, *placeholders: str) -> Column:
    """Replace the given placeholder values with null."""
    return F.when(~text.isin(*placeholders), text)


def shape(text: Column) -> Column:
    """Replace each run of ASCII digits with ``9`` and each run of ASCII letters with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")


def lower(text: Column) -> Column:
    """Lowercase using full Unicode case mappings. Spark's built-in depends on the JVM locale."""
    return _change_case_in_root_locale(F.lower, text)


def upper(text: Column) -> Column:
    """Uppercase using full Unicode case mappings, regardless of the JVM locale."""
    return _change_case_in_root_locale(F.upper, text)


def _change_case_in_root_locale(
    change_case: Callable[[Column], Column], text: Column
) -> Column:
    # Spark already has a fast path for ASCII strings under this collation.
    return F.collate(change_case(F.collate(text, "UNICODE")), "UTF8_BINARY")


@functools.cache
def _build_accent_tables() -> tuple[dict[str, str], str]:
    """Build a map of accented lowercase letters to base letters, and a combining accent regex.

    An accent is a mark in the canonical decomposition of some letter. Other marks, such as the
    vowel signs of Indic and Thai scripts, are preserved because they distinguish words.
    """
    base_letters, accents = {"ς": "σ"}, set()
    for letter in filter(str.isalpha, map(chr, range(0x80, sys.maxunicode + 1))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and unicodedata.category(marks[0])[0] == "M":
            accents.update(marks)
            if letter == letter.lower():
                base_letters[letter] = base
    return base_letters, f"[{''.join(sorted(accents))}]+"


def fold_case_and_accents(text: Column) -> Column:
    """Return a comparison key that ignores case and accents, whether composed or decomposed."""
    lowered = lower(text)
    base_letters, accent_pattern = _build_accent_tables()
    translated = F.translate(
        lowered, "".join(base_letters), "".join(base_letters.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(translated, accent_pattern, "")
    )
