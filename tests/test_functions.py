"""Test column functions against examples and plain Python. All invalid inputs are synthetic."""

import random
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starclean.functions import dates, money, numbers, text
from starclean.operators.columns import literal_table
from starclean.plans.transactions.repairs import LABEL_STANDARDIZERS
from tests.support import evaluate_column_function, settings


def assert_examples(spark, function, examples):
    assert (
        dict(
            zip(
                examples,
                evaluate_column_function(spark, function, examples),
                strict=True,
            )
        )
        == examples
    )


def random_texts(alphabet, count=4000):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(count)]


WORDS = random_texts(
    [*"aAbB   -'1éÉกั(_\t\n\xa0\N{IDEOGRAPHIC SPACE}", "Ab", "nan", "None"]
)


def test_strip_and_case_conversion_match_python(spark):
    assert evaluate_column_function(spark, text.strip, WORDS) == [
        w.strip() for w in WORDS
    ]
    assert evaluate_column_function(spark, text.strip_title, WORDS) == [
        w.strip().title() for w in WORDS
    ]
    assert evaluate_column_function(spark, text.strip_upper, WORDS) == [
        w.strip().upper() for w in WORDS
    ]
    assert evaluate_column_function(spark, text.strip_lower, WORDS) == [
        w.strip().lower() for w in WORDS
    ]
    assert evaluate_column_function(spark, text.strip_capitalize, WORDS) == [
        w.strip().capitalize() for w in WORDS
    ]


def test_tidy_text_matches_python(spark):
    null_tokens = {"", *text.NULL_TOKENS}
    expected = [
        "Unknown" if w.strip() in null_tokens else " ".join(w.split()).title()
        for w in WORDS
    ]
    assert evaluate_column_function(spark, text.tidy_text, WORDS) == expected


def test_tidy_text_examples(spark):
    examples = {
        None: "Unknown",
        "None": "Unknown",
        "NONE": "None",
        "wi-fi box 2gb": "Wi-Fi Box 2Gb",
        "chef's": "Chef'S",
        "a\tb": "A B",
        f"{text.WHITE_SPACE}a{text.WHITE_SPACE}b{text.WHITE_SPACE}": "A B",
    }
    assert_examples(spark, text.tidy_text, examples)


def test_tidy_text_does_not_truncate_long_strings(spark):
    normalized = "Word " * 100_000 + "End"
    padded = "a" + " " * 200_000 + "b"
    assert evaluate_column_function(
        spark, text.tidy_text, [normalized, normalized.lower(), padded]
    ) == [normalized, normalized, "A B"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(spark, ansi):
    valid = {
        **{
            "+2": "2",
            "3.0": "3",
            ".75": "0.75",
            "5.": "5",
            "5e-2": "0.05",
            "1E1": "10",
        },
        **{
            "\xa0-4.5\t": "-4.5",
            "0e99": "0",
            "1e-999999999": "0",
            "0" * 500 + "7": "7",
        },
        **{
            "999999999.999999": "999999999.999999",
            " 999999999.999999": "999999999.999999",
        },
    }
    invalid = [
        None,
        "",
        " ",
        "nan",
        "inf",
        "1d",
        "1f",
        "0x1",
        "10%",
        "1,000",
        "฿5",
        "๑๒",
        "1 2",
        ".",
    ]
    invalid += [
        "-",
        "e5",
        "1e",
        "1e9",
        "-1000000000",
        "1e999999999999",
        "9" * 5000,
        "\x001",
    ]
    examples = {**{k: Decimal(v) for k, v in valid.items()}, **dict.fromkeys(invalid)}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_examples(spark, numbers.parse_number, examples)


def test_truncate_rounds_toward_zero(spark):
    examples = {"2.7": 2, "0.9996": 0, "-2.7": -2, "junk": 0, None: 0}
    assert_examples(
        spark, lambda col: numbers.truncate(numbers.number_or_zero(col)), examples
    )


def test_parse_money(spark):
    examples = {
        "฿1,250.50": Decimal("1250.5"),
        " -9,9 ฿": Decimal(-99),
        "฿": None,
        "5 baht": None,
    }
    assert_examples(spark, money.parse_money, examples)


@pytest.mark.parametrize(
    ("parse", "readable"), [(money.parse_money, "฿5"), (dates.parse_date, "2026-03-05")]
)
def test_strict_parsers_reject_invalid_input_but_allow_null(spark, parse, readable):
    parse_strict = partial(parse, strict=True)
    assert evaluate_column_function(
        spark, parse_strict, [readable, None]
    ) == evaluate_column_function(spark, parse, [readable, None])
    with pytest.raises(PySparkException, match="Unreadable .*'TBC'"):
        evaluate_column_function(spark, parse_strict, [readable, "TBC"])


def test_totals_are_exact_at_every_magnitude(spark):
    rng = random.Random(3)

    def random_decimal():
        digits = rng.randrange(1, 16)
        return Decimal(rng.randrange(-(10**digits) + 1, 10**digits)).scaleb(-6)

    rounding_edge_cases = [
        ("1", "0.25", "0.5"),
        ("1", "0.25", "50"),
        ("1.000001", "0.135", "0.000001"),
        ("1.000001", "0.135", "0.0001"),
        ("-1", "0.125", "0"),
        ("999999999.999999", "999999999.999999", "-999999999.999999"),
    ]
    cases = [tuple(map(Decimal, case)) for case in rounding_edge_cases]
    cases += [
        (random_decimal(), random_decimal(), random_decimal()) for _ in range(3000)
    ]
    df = literal_table(spark, dict.fromkeys("qpd", numbers.NUMBER_TYPE), cases)
    operands = [F.col(name) for name in "qpd"]
    totals_df = df.select(
        money.total_after_discount_rate(*operands),
        money.total_after_discount_percent(*operands),
    )
    with localcontext(prec=60, rounding=ROUND_HALF_EVEN):
        cent = Decimal("0.01")
        expected = [
            ((q * p * (1 - d)).quantize(cent), (q * p * (1 - d / 100)).quantize(cent))
            for q, p, d in cases
        ]
    assert [tuple(row) for row in totals_df.collect()] == expected


def test_net_amount_is_rounded_twice(spark):
    def compute_net_amount(price):
        gross = money.gross_amount(lit(Decimal(1)), numbers.parse_number(price))
        return money.net_amount(gross, lit(Decimal(50)))

    assert_examples(
        spark, compute_net_amount, {"0.254": Decimal("0.12"), "0.27": Decimal("0.14")}
    )


def test_format_money(spark):
    examples = {
        "12345.6": "12,345.60",
        "0.125": "0.12",
        "-1234.135": "-1,234.14",
        None: None,
    }
    assert_examples(
        spark, lambda col: money.format_money(numbers.parse_number(col)), examples
    )


def test_percentage_rounds_half_even(spark):
    counts = [(1, 800), (3, 800), (1, 3), (0, 0), (10**12 + 1, 8 * 10**14)]
    df = literal_table(spark, {"part": "bigint", "whole": "bigint"}, counts)
    percentages_df = df.select(
        numbers.percentage(F.col("part"), F.col("whole")).cast("double")
    )
    assert [pct for (pct,) in percentages_df.collect()] == [
        0.12,
        0.38,
        33.33,
        None,
        0.13,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp(spark, ansi):
    examples = {
        "2026/3/4": datetime(2026, 3, 4),
        "03/04/2026": datetime(2026, 3, 4),
        "25-04-2026T9:05": datetime(2026, 4, 25, 9, 5),
        "\xa0mAR 5, 2026 23:59:59.5 ": datetime(2026, 3, 5, 23, 59, 59, 500000),
        "5-OCT-2026T0:00": datetime(2026, 10, 5),
        # This time falls in a DST gap in the session time zone.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "1234",
        "2026-25-04",
        "2026-03/04",
        "0000-01-01",
        "31/02/2026",
        "1/2/26",
    ]
    invalid += [
        "2026-03-04 24:00",
        "2026-03-04 9",
        "2026-03-04 9:5",
        "2026-03-04 09:00:60",
        "today",
    ]
    invalid += [
        "2026-03-04T09:00Z",
        "2026-03-04  09:00",
        "2026-03-04t09:00",
        "March 5, 2026",
        "epoch",
    ]
    invalid += [
        "2026-03-04 09:00:00.1234567",
        "2026-03-04 09:00:00.",
        "5/Mar/2026",
        "๒๕๖๙-01-01",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_examples(
            spark, dates.parse_timestamp, {**examples, **dict.fromkeys(invalid)}
        )


@pytest.mark.parametrize("day_first", [True, False])
def test_parse_date_falls_back_to_alternate_day_month_order(spark, day_first):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    examples = {}
    for year, separator in [(2024, "/"), (2025, "-")]:
        for a in range(33):
            for b in range(33):
                candidates = [date_or_none(year, a, b), date_or_none(year, b, a)]
                preferred, fallback = reversed(candidates) if day_first else candidates
                examples[separator.join([str(a), str(b), str(year)])] = (
                    preferred or fallback
                )
                examples[separator.join([f"{a:02}", f"{b:02}", str(year)])] = (
                    preferred or fallback
                )
                examples[separator.join([str(year), str(a), f"{b:02}"])] = candidates[0]
    assert_examples(spark, partial(dates.parse_date, day_first=day_first), examples)


def generate_mutations(seeds, alphabet, count):
    """Yield random seed strings, each with up to two characters inserted, replaced or deleted."""
    rng = random.Random(9)
    for _ in range(count):
        characters = list(rng.choice(seeds))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(characters) + 1)
            replacement = rng.choices(alphabet, k=rng.randrange(2))
            characters[index : index + rng.randrange(2)] = replacement
        yield "".join(characters)


def parse_with_strptime(value, day_first):
    time_pattern = r"(?:[ T](\d\d?:\d\d(?::[0-5]\d(?:\.\d{1,6})?)?))?"
    match = re.fullmatch(rf"(\S+?|\w+ \d+, \d+){time_pattern}", value.strip(), re.ASCII)
    base_formats = ["%d-%m-%Y", "%m-%d-%Y"] if day_first else ["%m-%d-%Y", "%d-%m-%Y"]
    date_formats = [
        fmt.replace("-", sep) for fmt in ("%Y-%m-%d", *base_formats) for sep in "-/"
    ]
    for date_format in [*date_formats, "%b %d, %Y", "%d-%b-%Y"] if match else []:
        for time_format in ("%H:%M", "%H:%M:%S", "%H:%M:%S.%f"):
            with suppress(ValueError):
                return datetime.strptime(
                    f"{match[1]}|{match[2] or '0:00'}", f"{date_format}|{time_format}"
                )
    return None


@pytest.mark.parametrize("day_first", [True, False])
def test_parse_timestamp_matches_strptime_on_fuzzed_input(spark, day_first):
    date_strings = [
        "2024-02-29",
        "2026/3/4",
        "03/04/2026",
        "1-12-2025",
        "Mar 5, 2026",
        "30-Sep-2026",
    ]
    seeds = [
        day + time for day in date_strings for time in ("", "", " 9:05", "T23:59:01.25")
    ]
    fuzzed_values = list(generate_mutations(seeds, "0112233459-/ T:.,a\t\n", 6000))
    parse = partial(dates.parse_timestamp, day_first=day_first)
    assert_examples(
        spark, parse, {s: parse_with_strptime(s, day_first) for s in fuzzed_values}
    )


def test_parse_number_matches_decimal_on_fuzzed_input(spark):
    def parse_with_decimal(value):
        with suppress(ArithmeticError):
            number = Decimal(value.strip())
            return number if abs(number) < 10**9 else None

    seeds = ["12", "-3.50", ".75", "5e-2", "1E1", "123456789.123"]
    parsed = {
        s: parse_with_decimal(s)
        for s in generate_mutations(seeds, "0159+-.eE ,d%\n", 6000)
    }
    within_six_decimals = {
        s: n for s, n in parsed.items() if n is None or n == round(n, 6)
    }
    assert_examples(spark, numbers.parse_number, within_six_decimals)


def test_standardizes_labels(spark):
    genders = {" MALE\xa0": "M", "ผู้หญิง": "F", "female?": "Unknown", None: "Unknown"}
    payments = {
        "bank account": "Credit Card",
        "โอนเงิน": "Bank Transfer",
        "cash": "Unknown",
    }
    assert_examples(spark, LABEL_STANDARDIZERS["gender"], genders)
    assert_examples(
        spark, LABEL_STANDARDIZERS["payment_method"], {**payments, None: "Unknown"}
    )
    assert_examples(
        spark,
        LABEL_STANDARDIZERS["order_status"],
        {"Done ": "Completed", "lost": "Unknown"},
    )
