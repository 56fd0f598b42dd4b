"""Profiling queries for the raw tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starclean.functions.numbers import parse_number
from starclean.operators import profile, sketches
from starclean.operators.columns import select_output_columns, data_columns
from starclean.plans.profiling.overview import duplicate_rows, get_first_rows
from starclean.plans.transactions.repairs import NUMERIC_COLUMNS
from starclean.sources.tables import (
    WEB_TRANSACTIONS,
    read_with_file_schema,
    read_for_parsing,
    read_table,
)

SALES_SOURCES = ("shop_orders", "store_logs", "web_transactions")
BUSINESS_KEYS = {
    "shop_orders": "order_id",
    "store_logs": "sale_id",
    "web_transactions": "transaction_id",
    "order_batches": "order_id",
}
DATE_COLUMNS = (
    ("shop_orders", "order_date"),
    ("store_logs", "sale_date"),
    ("web_transactions", "order_date"),
    ("order_batches", "order_datetime"),
    ("order_batches", "order_date"),
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five web transactions in file order."""
    return get_first_rows(_transactions(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and completeness of every stored column in the three sales sources."""
    tables = {
        name: read_with_file_schema(spark, data_dir, name) for name in SALES_SOURCES
    }
    return profile.union_table_results(
        {name: profile.describe_schema(df) for name, df in tables.items()}
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each web transaction column."""
    transactions_df = _transactions(spark, data_dir)
    return select_output_columns(
        profile.count_missing_values(transactions_df, data_columns(WEB_TRANSACTIONS))
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per numeric transaction column."""
    transactions_df = read_for_parsing(spark, data_dir, "web_transactions")
    numeric_exprs = {name: parse_number(col(name)) for name in NUMERIC_COLUMNS}
    return select_output_columns(
        profile.describe_numeric_columns(transactions_df, numeric_exprs)
    )


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each web transaction column."""
    return profile.distinct_counts(
        _transactions(spark, data_dir), data_columns(WEB_TRANSACTIONS)
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count for each web transaction column without shuffling values."""
    transactions_df = _transactions(spark, data_dir)
    return sketches.estimate_distinct(transactions_df, data_columns(WEB_TRANSACTIONS))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer ids, emails and provinces occur in at least 1% of transactions."""
    columns = ["customer_id", "customer_email", "province"]
    return sketches.estimate_frequent_values(_transactions(spark, data_dir), columns)


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the patterns of transaction dates and numbers to detect new formats."""
    columns = ["order_date", "load_timestamp", *NUMERIC_COLUMNS]
    return profile.profile_value_patterns(_transactions(spark, data_dir), columns)


def date_order_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day-first, month-first and ambiguous dates in each source date column."""
    profile_dfs = []
    for name, column in DATE_COLUMNS:
        counts_df = profile.profile_date_order(
            read_table(spark, data_dir, name), column
        )
        profile_dfs.append(
            profile.union_table_results(
                {name: counts_df.selectExpr(f"'{column}' column_name", "*")}
            )
        )
    return reduce(DataFrame.union, profile_dfs)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each sales source that exactly duplicate an earlier row."""
    return profile.union_table_results(
        {
            name: duplicate_rows(read_table(spark, data_dir, name))
            for name in SALES_SOURCES
        }
    )


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null business keys in each source."""
    counts_by_table = {}
    for name, key in BUSINESS_KEYS.items():
        counts_by_table[name] = profile.count_duplicates(
            read_table(spark, data_dir, name), [key]
        ).selectExpr(
            f"'{key}' AS key_column", "row_count", "repeated_rows", "null_key_rows"
        )
    return profile.union_table_results(counts_by_table)


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_transactions")
