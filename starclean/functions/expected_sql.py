"""Independent DuckDB SQL implementations of the column functions, used to build expected results.

Each function takes SQL expressions and returns a SQL expression.
"""

_SPACE = r"[\t\n\v\f\r\x{85}\p{Z}]"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def title(text: str) -> str:
    """Convert to title case, treating each run of cased letters as a word."""
    runs = rf"regexp_extract_all(lower({text}), '\p{{Ll}}+|\P{{Ll}}+')"
    return f"array_to_string(list_transform({runs}, lambda run: upper(run[1]) || run[2:]), '')"


def normalize_text(text: str, default: str = "Unknown") -> str:
    """Normalize whitespace and case, replacing missing values with ``default``."""
    collapsed = f"regexp_replace({strip(text)}, '{_SPACE}+', ' ', 'g')"
    return f"""CASE WHEN coalesce({strip(text)}, '') IN ('', 'nan', 'NaN', 'None', 'null')
                    THEN '{default}' ELSE {title(collapsed)} END"""


def number(text: str) -> str:
    """Parse a decimal, returning null for invalid input."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({strip(text)}, '{pattern}')
                    THEN TRY_CAST({strip(text)} AS DECIMAL(15,6))::DECIMAL(38,6) END"""


def parse_money(text: str) -> str:
    """Parse an amount, ignoring baht signs and commas."""
    return number(f"regexp_replace({text}, '[฿,]', '', 'g')")


def round_to_cents(amount: str) -> str:
    """Round half-even to two decimal places."""
    return f"""(CASE WHEN abs({amount}) % 0.02 = 0.005 THEN trunc({amount}, 2)
                     ELSE round({amount}, 2) END)::DECIMAL(38,2)"""


def percentage(count: str, total: str) -> str:
    """Compute a percentage, rounded half-even to two decimal places using integer arithmetic."""
    quotient = f"(10000 * ({count}) // ({total}))"
    remainder = f"(10000 * ({count}) % ({total}))"
    rounds_up = f"(2 * {remainder} > {total} OR (2 * {remainder} = {total} AND {quotient} % 2 = 1))"
    return f"CASE WHEN {total} > 0 THEN ({quotient} + {rounds_up}::INT) / 100 END"


def parse_timestamp(text: str, day_first: bool = False) -> str:
    """Parse a timestamp in any supported format, returning null for invalid input."""
    date_pattern = (
        r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}"
        r"|[A-Za-z]{3} \d\d?, \d{4}|\d\d?-[A-Za-z]{3}-\d{4}"
    )
    time_pattern = r"([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?"
    parts = f"regexp_extract({strip(text)}, '^({date_pattern})(?:[ T]{time_pattern})?$', ['d', 'h', 'm', 's'])"

    def try_make_date(year: str, month: str, day: str) -> str:
        return f"TRY(make_date(nullif({year}::INT, 0), {month}::INT, {day}::INT))"

    numeric_dates = [
        try_make_date("f[3]", "f[1]", "f[2]"),
        try_make_date("f[3]", "f[2]", "f[1]"),
    ]
    named_month_dates = [
        try_make_date("f[3]", f"list_position({_MONTHS}, lower(f[1]))", "f[2]"),
        try_make_date("f[3]", f"list_position({_MONTHS}, lower(f[2]))", "f[1]"),
    ]
    year_last = ", ".join(
        [*(reversed(numeric_dates) if day_first else numeric_dates), *named_month_dates]
    )
    date = f"""list_transform([regexp_extract_all(p.d, '[0-9A-Za-z]+')], lambda f:
        CASE WHEN length(f[1]) = 4 THEN {try_make_date("f[1]", "f[2]", "f[3]")}
             ELSE coalesce({year_last}) END)[1]"""
    seconds = "('0' || p.h)::INT * 3600 + ('0' || p.m)::INT * 60 + ('0' || p.s)::DECIMAL(20,6)"
    timestamp = f"{date} + to_microseconds((({seconds}) * 1000000)::BIGINT)"
    return f"list_transform([{parts}], lambda p: {timestamp})[1]"


def date_key(date: str) -> str:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return f"strftime({date}, '%Y%m%d')::INT"
