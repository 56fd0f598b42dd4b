"""Normalize whitespace and case. Spark's ``trim`` and ``initcap`` only recognize ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    equal_null,
    initcap,
    left,
    lit,
    lower,
    regexp_replace,
    rlike,
    substr,
    trim,
    upper,
    when,
)

# Placeholder for a missing name or label.
UNKNOWN = "Unknown"

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"

# Tokens that upstream exports write to text fields in place of null.
NULL_TOKENS = ("nan", "NaN", "None", "null")

# Fast path: most values are already normalized, so one anchored match lets them skip all rewrites.
_NORMALIZED_WORD_PATTERN = r"(?:[A-Z][a-z]*+(?![A-Z])|[!-@]|\p{IsThai}++)++"
_NORMALIZED_TEXT_PATTERN = rf"^(?!(?:{'|'.join(NULL_TOKENS)})\z){_NORMALIZED_WORD_PATTERN}(?: {_NORMALIZED_WORD_PATTERN})*+\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains a match for the Java regex. Null input returns null."""
    return rlike(text, lit(pattern))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_lower(text: Column) -> Column:
    """Trim and lowercase. Used to normalize email addresses and label aliases."""
    return lower(strip(text))


def strip_upper(text: Column) -> Column:
    """Trim and uppercase. Used to normalize codes."""
    return upper(strip(text))


def strip_capitalize(text: Column) -> Column:
    """Trim, then uppercase the first character and lowercase the rest."""
    stripped = strip(text)
    return concat(upper(left(stripped, lit(1))), lower(substr(stripped, lit(2))))


def title_case(text: Column) -> Column:
    """Title-case each run of cased letters: ``wi-fi 2gb`` becomes ``Wi-Fi 2Gb``.

    A temporary space is inserted before each run so that ``initcap`` treats it as a word.
    """
    spaced = regexp_replace(text, r"\p{LC}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{LC})", "")


def strip_title(text: Column, default: str = UNKNOWN) -> Column:
    """Trim and title-case, preserving internal whitespace.

    Null becomes ``default``; blank input becomes an empty string.
    """
    already_normalized = when(matches(text, _NORMALIZED_TEXT_PATTERN), text)
    return coalesce(already_normalized, title_case(strip(text)), lit(default))


def has_text(text: Column) -> Column:
    """Check that a value is not null, blank or one of ``NULL_TOKENS``."""
    missing_pattern = rf"^{SPACE}*+(?:{'|'.join(NULL_TOKENS)})?{SPACE}*+\z"
    return equal_null(matches(text, missing_pattern), lit(False))


def tidy_text(text: Column, default: str = UNKNOWN) -> Column:
    """Trim, collapse internal whitespace and title-case. Missing values become ``default``."""
    collapsed = trim(regexp_replace(text, f"{SPACE}+", " "))
    return coalesce(
        when(matches(text, _NORMALIZED_TEXT_PATTERN), text),
        when(has_text(text), title_case(collapsed)),
        lit(default),
    )


def text_shape(text: Column) -> Column:
    """Build a format mask by replacing each ASCII digit with ``9`` and each word with ``A``."""
    return regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "A"), r"\d", "9")
