"""Parse raw numeric strings into exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, bround, coalesce, lit, try_divide, when

from starclean.functions.text import SPACE, matches, strip

# Holds magnitudes below one billion, to six decimal places. Larger values are treated as invalid.
NUMBER_TYPE = "decimal(15,6)"

_PLAIN_DECIMAL_PATTERN = r"^-?\d{1,9}+(?:\.\d{1,6}+)?+\z"
_NUMBER_PATTERN = (
    rf"^{SPACE}*+[+-]?(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?\d++)?+{SPACE}*+\z"
)
_INTEGER_PATTERN = rf"^{SPACE}*+[+-]?\d++{SPACE}*+\z"


def parse_number(text: Column) -> Column:
    """Parse a number such as ``+2``, ``3.0``, ``.75`` or ``5e-2``; return null for invalid input.

    Surrounding whitespace is ignored. The patterns reject values a plain cast would accept, such
    as ``1d``, ``nan`` and non-ASCII digits. Formats other than plain decimals are cast via double,
    which preserves all 15 digits of ``NUMBER_TYPE`` and, unlike decimal, parses ``1e-999999999``
    in constant time.
    """
    plain_decimal = when(matches(text, _PLAIN_DECIMAL_PATTERN), text)
    fallback = when(matches(text, _NUMBER_PATTERN), strip(text)).try_cast("double")
    return coalesce(plain_decimal.try_cast(NUMBER_TYPE), fallback.try_cast(NUMBER_TYPE))


def number_or_zero(text: Column) -> Column:
    """Parse with ``parse_number``, defaulting to 0 for null or invalid input."""
    return coalesce(parse_number(text), lit(Decimal(0)))


def whole_or_zero(text: Column) -> Column:
    """Parse with ``number_or_zero`` and truncate to an integer."""
    return truncate(number_or_zero(text))


def is_integer_string(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed integer with no decimal point or exponent."""
    return matches(text, _INTEGER_PATTERN)


def truncate(value: Column) -> Column:
    """Truncate toward zero to an integer."""
    return value.cast("bigint")


def percentage(count: Column, total: Column) -> Column:
    """Compute ``100 * count / total``, rounded half-even to two places; null if ``total`` is 0."""
    return bround(try_divide((count * 100).cast("decimal(18,0)"), total), 2)


def descending_sort_key(int_col: Column | str) -> Column:
    """Reverse an integer's sort order with bitwise NOT, which unlike negation cannot overflow."""
    return bitwise_not(int_col)
