"""Test that store history distinguishes renames from misdated sales and supports as-of joins."""

from contextlib import nullcontext
from datetime import date
from unittest.mock import patch

import pytest

from starclean.operators import lookup
from starclean.plans.store import history as store_history
from starclean.plans.store.cleaning import deduplicate_logs
from starclean.plans.store.queries import store_attribute_history, store_sales_as_of
from starclean.sources.tables import read_table
from tests.support import (
    get_explain_output,
    paths_of_large_tables,
    rows_of,
    settings,
    table,
    write_tables,
)


def test_rename_requires_two_consecutive_observed_days_and_can_revert(spark, tmp_path):
    daily_names = [
        None,
        "Old",
        "old",
        "New",
        "Old",
        "Old",
        "New",
        None,
        "New",
        "Old",
        "Old",
    ]
    observations = [
        *(("A", day, name) for day, name in enumerate(daily_names, 1)),
        ("B", 5, "Once"),
    ]
    logs = [
        {
            "store_code": store,
            "sale_date": f"2026-01-{day:02}",
            "branch": name,
            "quantity": "1",
        }
        | {"line_no": line_no, "sale_id": str(line_no)}
        for line_no, (store, day, name) in enumerate(observations)
    ]
    history_df = store_attribute_history(spark, write_tables(tmp_path, store_logs=logs))
    assert rows_of(history_df.drop("province", "region", "is_current")) == [
        ("A", 1, "Old", date(2026, 1, 1), date(2026, 1, 7)),
        ("A", 2, "New", date(2026, 1, 7), date(2026, 1, 10)),
        ("A", 3, "Old", date(2026, 1, 10), None),
        ("B", 1, "Once", date(2026, 1, 5), None),
    ]


def write_logs(directory, rows):
    columns = "line_no", "quantity", "sale_id", "store_code", "sale_date", "branch"
    logs = [
        dict(zip(columns, (line_no, "1", *row))) for line_no, row in enumerate(rows)
    ]
    return write_tables(directory, store_logs=logs)


def test_as_of_join_avoids_shuffle_with_many_trading_days(spark, tmp_path):
    rows = [
        (f"{store}{day}", store, f"2026-01-{day:02}", "Name")
        for store in "ABCDEFGH"
        for day in range(1, 29)
    ]
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}),
        patch.object(lookup, "BROADCAST_LIMIT_BYTES", 5000),
        patch.object(
            store_history, "dim_location", wraps=store_history.dim_location
        ) as dim_location_spy,
    ):
        sales_df = store_sales_as_of(spark, write_logs(tmp_path, rows))
        assert "hashpartitioning" not in get_explain_output(sales_df)
    assert not dim_location_spy.called
    assert rows_of(sales_df.select("version_no", "branch")) == [(1, "Name")] * len(rows)


def test_logs_are_parsed_before_shuffle(spark, sample_dir):
    deduped_df = deduplicate_logs(
        read_table(spark, sample_dir, "store_logs"), "store_code"
    )
    after_shuffle, _, before_shuffle = get_explain_output(deduped_df).partition(
        "Exchange"
    )
    assert "upper(" in before_shuffle and "upper(" not in after_shuffle


def test_duplicates_spelling_variants_and_missing_values_do_not_trigger_rename(
    spark, tmp_path
):
    # The unparseable dates are synthetic values for this test.
    rows = [
        ("1", "A", "2026-01-01", "Stray"),
        ("2", " a", "2026-01-01", " old"),
        ("3", "A", "2026-01-01", "OLD"),
        ("3", "A", "not a date", "Stray"),
        ("4", "A", "2026-01-02", "unknown"),
        (None, "A", "2026-01-02", "Old"),
        (None, "A", "2026-01-03", "Stray"),
        ("5", None, "2026-01-02", "Old"),
        ("6", "A", "99/99/9999", "Old"),
        ("6", "A", "2026-01-02", "Old"),
        ("7", "B", "2026-01-02", None),
    ]
    sales_df = store_sales_as_of(spark, write_logs(tmp_path, rows))
    assert rows_of(
        sales_df.select("sale_id", "store_code", "branch", "current_branch")
    ) == [
        *((sale_id, "A", "Old", "Old") for sale_id in "1234"),
        ("5", None, None, None),
        ("7", "B", "Unknown", "Unknown"),
        (None, "A", "Old", "Old"),
    ]


@pytest.mark.parametrize("paths", [nullcontext, paths_of_large_tables])
def test_fact_outside_all_validity_periods_has_null_store_attributes(spark, paths):
    dates = {day: date(2026, 1, day) for day in range(1, 7)}
    periods = [
        ("A", 1, "Old", dates[2], dates[3], False),
        ("A", 2, "Brief", dates[3], dates[4], False),
        ("A", 3, "New", dates[5], None, True),
    ]
    sales = [("A", n) for n in (1, 2, 2, 3, 4, 5, 6, 99, None)] + [("B", 2), (None, 2)]
    facts = [(f"{store}{n}", store, n, 1.0) for store, n in sales]
    key_schema = {"sale_id": "string", "store_code": "string", "date_id": "int"}
    version_schema = {"store_code": "string", "version_no": "int", "branch": "string"}
    validity_schema = {
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    }
    tables = {
        "fact_sales": table(spark, facts, **key_schema, total_amount="double"),
        "dim_date": table(spark, dates.items(), date_id="int", full_date="date"),
        store_history.HISTORY: table(
            spark, periods, **version_schema, **validity_schema
        ),
    }
    with paths(spark):
        actual = rows_of(
            store_history.sales_as_of(tables).drop("store_code", "sale_date")
        )
    matches = {"A2": (1, "Old"), "A3": (2, "Brief"), "A5": (3, "New"), "A6": (3, "New")}
    assert actual == [
        (
            (sale_id, *matches[sale_id], "New", 1.0)
            if sale_id in matches
            else (sale_id, None, None, None, 1.0)
        )
        for sale_id in sorted(fact[0] for fact in facts)
    ]
