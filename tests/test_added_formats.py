"""Tests that custom date formats parse more inputs without affecting the default formats."""

from datetime import date, datetime
from functools import partial

from starclean.functions.dates import (
    MANUAL_ENTRY_FORMATS,
    parse_date,
    make_regex_normalizer,
)
from starclean.plans.orders.queries import parse_date_added_formats
from tests.support import evaluate_column_function, write_tables

TIMESTAMP_CASES = {
    "March 5, 2026 2:30 PM": (datetime(2026, 3, 5, 14, 30), "added"),
    " 5-SEPTEMBER-69 12:00 am\t": (datetime(1969, 9, 5), "added"),
    "2026-03-05T12:00:01.5 pM": (datetime(2026, 3, 5, 12, 0, 1, 500_000), "added"),
    "3/4/26": (datetime(2026, 3, 4), "added"),
    "25-04-68 09:15": (datetime(2068, 4, 25, 9, 15), "added"),
    "Feb 29, 00": (datetime(2000, 2, 29), "added"),
    "May 5, 2026": (datetime(2026, 5, 5), "default"),
    "2026-03-04": (datetime(2026, 3, 4), "default"),
    **dict.fromkeys(
        [
            None,
            "Sept 5, 2026",
            "Marches 5, 2026",
            "2/30/26",
            "3/4/026",
            "3-4/26",
            "3/4/26 PM",
        ]
        + ["3/4/26 13:00 PM", "3/4/26 0:30 AM", "3/4/26 2:30PM", "3/4/26 2:60 PM"],
        (None, "none"),
    ),
}


def test_parses_manually_entered_dates(spark, tmp_path):
    repairs = [
        {"line_no": line_no, "column_name": "order_date", "new_value": text}
        for line_no, text in enumerate(TIMESTAMP_CASES)
    ]
    ignored_repair = {"line_no": -1, "column_name": "Order_Date", "new_value": "3/4/26"}
    parsed_df = parse_date_added_formats(
        spark, write_tables(tmp_path, order_repairs=[ignored_repair, *repairs])
    )
    assert [row[1:] for row in sorted(parsed_df.collect())] == list(
        TIMESTAMP_CASES.values()
    )


def test_custom_format_combines_with_other_formats_and_day_first(spark):
    normalize_dots = make_regex_normalizer(r"^(\d+)\.(\d+)\.", "$1/$2/")
    parse = partial(
        parse_date, day_first=True, added=[normalize_dots, *MANUAL_ENTRY_FORMATS]
    )
    assert (
        evaluate_column_function(spark, parse, ["3.4.26", "3/4/26"])
        == [date(2026, 4, 3)] * 2
    )
    assert evaluate_column_function(spark, parse_date, ["3.4.26", "March 5, 2026"]) == [
        None,
        None,
    ]
