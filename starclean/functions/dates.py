"""Parse dates and timestamps in mixed formats.

Supported formats are ``2026-03-05``, ``2026/3/5``, ``05/03/2026``, ``5-3-2026``, ``Mar 5, 2026``
and ``5-Mar-2026``, each with an optional time after a space or ``T``. Strings are normalized to ISO
order and cast to ``timestamp_ntz``, so results are independent of the session time zone and locale.

Callers can support more formats by passing normalizers. Each normalizer converts its format to one
of the above and leaves other strings unchanged, so normalizers can be chained.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    dayofmonth,
    element_at,
    find_in_set,
    get,
    lit,
    lower,
    quarter,
    regexp_extract,
    regexp_replace,
    replace,
    to_date,
    transform,
    weekday,
    when,
    year,
)

from starclean.functions.flags import fail_if_unparseable
from starclean.functions.text import SPACE, matches

MONTHS = (
    "January February March April May June July August September October November December"
).split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MICROSECONDS_PER_HOUR = 3_600_000_000

# Date layouts as regex templates, with Y, M and D as placeholders for year, month and day.
_YEAR_FIRST = "Y[-/]M[-/]D"
_DAY_FIRST = "D[-/]M[-/]Y"
_MONTH_FIRST = "M[-/]D[-/]Y"
_NAMED_MONTH_LAYOUTS = ("M D, Y", "D-M-Y")

_YEAR = r"(?!0000)\d{4}"
_DAY = r"\d\d?"
_MONTH_NUMBER = r"(?:0?[1-9]|1[0-2])"
_SHORT_MONTHS = [month[:3].lower() for month in MONTHS]
_MONTH_NAME = f"(?i:{'|'.join(_SHORT_MONTHS)})"
_TIME = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_MIXED_SEPARATORS = r"\d++(?:-\d++/|/\d++-)"
_ISO_PATTERN = rf"^{_YEAR}-{_MONTH_NUMBER}-{_DAY}(?:{_TIME})?\z"


def _normalize_to_iso(
    text: Column, layouts: Sequence[str], month_pattern: str = _MONTH_NUMBER
) -> Column:
    """Convert to year-month-day plus time using the first matching layout; null if none matches."""
    fields = {"Y": f"({_YEAR})", "M": f"({month_pattern})", "D": f"({_DAY})"}
    template = "|".join(layouts)
    date_pattern = (
        f"(?!{_MIXED_SEPARATORS})(?:{template.translate(str.maketrans(fields))})"
    )
    pattern = rf"^{SPACE}*+{date_pattern}({_TIME})?{SPACE}*+\z"
    # Each field has one capture group per layout. Groups from unmatched layouts are empty.
    groups = list(enumerate((char for char in template if char in fields), 1))
    replacement = "-".join(
        "".join(f"${n}" for n, char in groups if char == field) for field in fields
    )
    normalized = regexp_replace(text, pattern, f"{replacement}${len(groups) + 1}")
    return when(matches(text, pattern), normalized)


def _normalize_named_month_to_iso(text: Column) -> Column:
    month_name = regexp_extract(text, "[A-Za-z]{3}", 0)
    month_num = find_in_set(lower(month_name), lit(",".join(_SHORT_MONTHS))).cast(
        "string"
    )
    return replace(
        _normalize_to_iso(text, _NAMED_MONTH_LAYOUTS, _MONTH_NAME),
        month_name,
        month_num,
    )


FormatNormalizer = Callable[[Column], Column]


def make_regex_normalizer(pattern: str, replacement: str) -> FormatNormalizer:
    """Return a normalizer that replaces Java regex matches; ``$1`` is the first capture group."""
    return lambda text: regexp_replace(text, pattern, replacement)


def full_month_names(text: Column) -> Column:
    """Abbreviate full month names in dates such as ``March 5, 2026`` and ``5-march-2026``."""
    return regexp_replace(text, rf"(?i)\b(?=(?:{'|'.join(MONTHS)})\b)(...)[a-z]*", "$1")


def two_digit_years(text: Column) -> Column:
    """Expand a date's trailing two-digit year to the range 1969 (``69``) to 2068 (``68``)."""
    prefix = rf"^({SPACE}*+(?:{_DAY}[-/](?:{_DAY}|[A-Za-z]++)[-/]|[A-Za-z]++ {_DAY}, ))"
    expanded_1900s = regexp_replace(
        text, rf"{prefix}(?=(?:69|[7-9]\d)(?!\d))", r"$1\19"
    )
    return regexp_replace(expanded_1900s, rf"{prefix}(?=\d\d(?!\d))", r"$1\20")


def twelve_hour_times(text: Column) -> Column:
    """Convert times such as ``2:30 PM`` to 24-hour format. ``12:00 AM`` is midnight."""
    pattern = rf"(?<=[ T])(0?[1-9]|1[0-2])(:[\d:.]++) ([AaPp])[Mm](?={SPACE}*+\z)"
    hour = regexp_extract(text, pattern, 1).try_cast("int") % 12
    hour += when(regexp_extract(text, pattern, 3).isin("P", "p"), 12).otherwise(0)
    replacement = concat(hour.cast("string"), lit("$2"))
    return coalesce(regexp_replace(text, lit(pattern), replacement), text)


MANUAL_ENTRY_FORMATS = (full_month_names, two_digit_years, twelve_hour_times)


def parse_timestamp(
    text: Column,
    day_first: bool = False,
    strict: bool = False,
    added: Sequence[FormatNormalizer] = (),
) -> Column:
    """Parse a ``timestamp_ntz``. Invalid input returns null, or fails the job if ``strict``.

    ``day_first`` only resolves ambiguous dates: ``25/04/2026`` is always 25 April, and year-first
    dates are never swapped. The ``added`` normalizers are applied in order, as a fallback for
    strings that cannot be parsed with the built-in formats.
    """
    year_last_layouts = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    iso_text = coalesce(
        when(matches(text, _ISO_PATTERN), text),
        _normalize_to_iso(text, [*year_last_layouts, _YEAR_FIRST]),
        _normalize_named_month_to_iso(text),
    )
    timestamp = iso_text.try_cast("timestamp_ntz")
    if added:
        # Use a single-element array so each step is evaluated once, however often it is referenced.
        fallback = array(text)
        for step in (*added, lambda normalized: parse_timestamp(normalized, day_first)):
            fallback = transform(fallback, step)
        timestamp = coalesce(timestamp, fallback[0])
    return fail_if_unparseable(text, timestamp, "date") if strict else timestamp


def parse_date(
    text: Column,
    day_first: bool = False,
    strict: bool = False,
    added: Sequence[FormatNormalizer] = (),
) -> Column:
    """Parse a date using ``parse_timestamp``, dropping the time of day."""
    return to_date(parse_timestamp(text, day_first, strict, added))


def parse_year_last(text: Column, day_first: bool) -> Column:
    """Parse a numeric year-last date in the given day/month order only; otherwise return null."""
    layout = _DAY_FIRST if day_first else _MONTH_FIRST
    return _normalize_to_iso(text, [layout]).try_cast("timestamp_ntz")


def null_if_after(timestamp: Column, cutoff: Column) -> Column:
    """Return ``timestamp``, or null if it is after ``cutoff``. A null cutoff means no limit."""
    return when(coalesce(timestamp <= cutoff, lit(True)), timestamp)


def hours_since_midnight(date: Column, timestamp: Column) -> Column:
    """Return fractional hours from the start of ``date`` to a ``timestamp_ntz`` value.

    Assumes 24-hour days. Uses subtraction because ``timestamp_diff`` would first convert both
    values to the session time zone.
    """
    seconds = (timestamp - date.cast("timestamp_ntz")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint") / MICROSECONDS_PER_HOUR


def date_key(date: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def date_dimension_columns(date: Column) -> dict[str, Column]:
    """Return date dimension columns by name, with full English month and weekday names."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": F.month(date),
        "month_name": element_at(lit(MONTHS), F.month(date)),
        "day": dayofmonth(date),
        "day_of_week": get(lit(WEEKDAYS), weekday(date)),
    }
