"""Validation, pricing and deduplication rules for orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, to_date

from starclean.functions.dates import date_key, parse_timestamp
from starclean.functions.flags import first_matching_label
from starclean.functions.money import gross_amount, net_amount
from starclean.functions.numbers import descending_sort_key, parse_number, truncate
from starclean.functions.text import strip_capitalize, strip_upper
from starclean.operators.columns import LINE_NO
from starclean.operators.dedup import get_latest_values
from starclean.operators.lookup import lookup_all

# Maps each rejection reason code to the predicate a valid row must satisfy. A row gets the code of
# the first predicate that evaluates to false or null.
VALIDATION_RULES = {
    "INVALID_CUSTOMER_FK": "customer_key IS NOT NULL",
    "INVALID_PRODUCT_FK": "product_key IS NOT NULL",
    "INVALID_ORDER_DATE": "order_ts IS NOT NULL",
    "INVALID_METRICS": (
        "quantity_value > 0 AND unit_price_value > 0 AND discount_pct_value BETWEEN 0 AND 100"
    ),
}

ID_COLUMNS = ("order_id", "customer_id", "product_id")
METRIC_COLUMNS = ("quantity", "unit_price", "discount_pct")
# The non-null columns of a priced row, followed by the nullable ones.
PRICED_COLUMNS = ("order_ts", *METRIC_COLUMNS, "gross_amount", "net_amount")
OPTIONAL_COLUMNS = ("payment_method", "sales_channel", "updated_at")
# Columns that identify and sort the versions of an order.
VERSION_COLUMNS = ("order_id", "batch_no", "updated_at", LINE_NO)
# Columns required to build a fact row from an order version.
FACT_VALUE_COLUMNS = ("customer_key", "product_key", *PRICED_COLUMNS, *OPTIONAL_COLUMNS)


def check_orders(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate aligned rows and add ``reason_code`` (null if valid). Bad rows never fail the job.

    ``customers_df`` and ``products_df`` map each known ID to a non-null key. Keys and parsed values
    are returned alongside the raw values to avoid repeating lookups and parsing. Non-order columns
    are dropped unless listed in ``keep``.
    """
    raw_columns = [*ID_COLUMNS, "order_time_text", *METRIC_COLUMNS, *OPTIONAL_COLUMNS]
    parsed_df = orders_df.selectExpr(
        LINE_NO, "batch_no", *raw_columns, *keep
    ).withColumns(
        {
            "order_ts": parse_timestamp(col("order_time_text")),
            **{f"{name}_value": parse_number(col(name)) for name in METRIC_COLUMNS},
        }
    )
    key_lookups = {
        ("customer_id",): customers_df.select("customer_id", "customer_key"),
        ("product_id",): products_df.select("product_id", "product_key"),
    }
    failures = {
        reason: f"({rule}) IS NOT TRUE" for reason, rule in VALIDATION_RULES.items()
    }
    return lookup_all(parsed_df, key_lookups).withColumn(
        "reason_code", first_matching_label(failures)
    )


def split_valid_and_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into valid and rejected DataFrames. Every row appears in exactly one."""
    return checked_df.filter("reason_code IS NULL"), checked_df.filter(
        "reason_code IS NOT NULL"
    )


def price_orders(valid_df: DataFrame) -> DataFrame:
    """Convert valid rows to typed values, add gross and net amounts, and normalize labels.

    Amounts are calculated before the quantity is truncated to an integer.
    """
    quantity, unit_price, discount = (col(f"{name}_value") for name in METRIC_COLUMNS)
    return valid_df.withColumn(
        "gross_amount", gross_amount(quantity, unit_price)
    ).withColumns(
        {
            "net_amount": net_amount(col("gross_amount"), discount),
            "quantity": truncate(quantity),
            "unit_price": unit_price,
            "discount_pct": discount,
            "payment_method": strip_upper(col("payment_method")),
            "sales_channel": strip_capitalize(col("sales_channel")),
        }
    )


def version_sort_order() -> list[Column]:
    """Return keys that sort versions from oldest to newest, treating a null ``updated_at`` as newest."""
    return [isnull("updated_at"), col("updated_at")]


def collapse_versions_per_batch(
    priced_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per batch and non-null order ID, with each column's latest non-null value."""
    return _collapse_versions(priced_df, ["batch_no", "order_id"], columns)


def get_first_versions(priced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each order's ``collapse_versions_per_batch`` row from its earliest batch, in one shuffle."""
    return _collapse_versions(
        priced_df,
        ["order_id"],
        ["batch_no", *columns],
        [descending_sort_key("batch_no")],
    )


def _collapse_versions(
    priced_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    precedence: Sequence[Column] = (),
) -> DataFrame:
    return get_latest_values(
        priced_df.filter("order_id IS NOT NULL"),
        keys,
        age_order=[*version_sort_order(), col(LINE_NO)],
        filled=[name for name in columns if name not in OPTIONAL_COLUMNS],
        sparse=[name for name in columns if name in OPTIONAL_COLUMNS],
        precedence=precedence,
    )


def with_date_key(versions_df: DataFrame) -> DataFrame:
    """Add a ``date_key`` column derived from the order timestamp."""
    return versions_df.withColumn("date_key", date_key(to_date("order_ts")))
