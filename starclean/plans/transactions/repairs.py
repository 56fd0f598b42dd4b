"""Row-level repairs and validation checks for transactions. None of them drops rows."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, to_date, when

from starclean.functions.dates import (
    hours_since_midnight,
    parse_timestamp,
    parse_year_last,
    null_if_after,
)
from starclean.functions.flags import holds, is_in_range
from starclean.functions.labels import label_by_keyword, label_by_value
from starclean.functions.money import total_after_discount_rate
from starclean.functions.numbers import parse_number
from starclean.functions.text import UNKNOWN
from starclean.plans.transactions.vocabulary import (
    GENDERS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)

LABEL_STANDARDIZERS = {
    "gender": partial(label_by_value, vocabulary=GENDERS),
    "payment_method": partial(label_by_keyword, vocabulary=PAYMENT_METHODS),
    "order_status": partial(label_by_value, vocabulary=ORDER_STATUSES),
}
NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_rate", "transaction_amount")
PARSED_DATE_COLUMNS = ("load_ts", "day_first")

# Validation thresholds for quantity, amount discrepancy and load delay.
QUANTITY_RANGE = (1, 20)
AMOUNT_TOLERANCE = Decimal("1.00")
ON_TIME_HOURS = 24


def with_standardized_labels(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace the raw values in ``columns`` with their standard labels."""
    return rows.withColumns(
        {name: LABEL_STANDARDIZERS[name](col(name)) for name in columns}
    )


def with_status(rows: DataFrame) -> DataFrame:
    """Standardize ``order_status`` and flag whether it is a known status."""
    is_known = col("order_status") != UNKNOWN
    return with_standardized_labels(rows, "order_status").withColumn(
        "is_order_status_valid", is_known
    )


def with_numbers(rows: DataFrame) -> DataFrame:
    """Parse ``NUMERIC_COLUMNS`` from strings to exact decimals. Invalid values become null."""
    return rows.withColumns({name: parse_number(col(name)) for name in NUMERIC_COLUMNS})


def with_quantity_check(rows: DataFrame) -> DataFrame:
    """Flag whether the parsed quantity is within ``QUANTITY_RANGE``."""
    return rows.withColumn(
        "is_quantity_valid", is_in_range(col("quantity"), *QUANTITY_RANGE)
    )


def is_amount_mismatch(actual: Column, expected: Column) -> Column:
    """Return whether both amounts are non-null and differ by more than ``AMOUNT_TOLERANCE``."""
    return holds(F.abs(actual - expected) > AMOUNT_TOLERANCE)


def with_reconciled_amount(rows: DataFrame) -> DataFrame:
    """Overwrite the amount with the recomputed total, keep the original and flag mismatches."""
    original = col("transaction_amount")
    expected = col("expected_amount")
    computed = total_after_discount_rate(
        col("quantity"), col("unit_price"), col("discount_rate")
    )
    return rows.withColumn("expected_amount", computed).withColumns(
        {
            "transaction_amount": expected,
            "transaction_amount_original": original,
            "amount_diff": F.abs(original - expected),
            "is_amount_mismatch": is_amount_mismatch(original, expected),
        }
    )


def with_parsed_dates(rows: DataFrame) -> DataFrame:
    """Add ``load_ts`` and ``day_first`` (the order date parsed day-first), unless both exist."""
    if set(PARSED_DATE_COLUMNS) <= set(rows.columns):
        return rows
    return rows.withColumns(
        {
            "load_ts": parse_timestamp(col("load_timestamp")),
            "day_first": parse_timestamp(col("order_date"), day_first=True),
        }
    )


def resolve_order_date(rows: DataFrame) -> DataFrame:
    """Resolve ``order_date``: try day-first, then month-first, then the load date (flagged imputed).

    Dates after the load time are rejected, since an order cannot be loaded before it is placed.
    Only rows whose ``day_first`` value is rejected this way are reparsed as month-first.
    """
    day_first = col("day_first")
    load_ts = col("load_ts")
    month_first = parse_year_last(col("order_date"), day_first=False)
    valid_ts = null_if_after(col("_reading"), load_ts)
    resolved_columns = {
        "order_date": to_date(coalesce(valid_ts, load_ts)),
        "is_order_date_imputed": isnull(valid_ts),
    }
    candidate_ts = when(day_first > load_ts, month_first).otherwise(day_first)
    return (
        rows.withColumn("_reading", candidate_ts)
        .withColumns(resolved_columns)
        .drop("_reading")
    )


def with_resolved_date(rows: DataFrame) -> DataFrame:
    """Add ``load_ts`` and parse ``order_date``, disambiguating day and month by load time."""
    return resolve_order_date(with_parsed_dates(rows)).drop("day_first")


def is_late(delay_hours: Column) -> Column:
    """Return whether the delay is non-null and exceeds ``ON_TIME_HOURS``."""
    return holds(delay_hours > ON_TIME_HOURS)


def with_load_delay(rows: DataFrame) -> DataFrame:
    """Add the hours from the start of the resolved order date to the load time, and ``is_late``."""
    delay_hours = hours_since_midnight(col("order_date"), col("load_ts"))
    return rows.withColumns(
        {"load_delay_hours": delay_hours, "is_late": is_late(delay_hours)}
    )
