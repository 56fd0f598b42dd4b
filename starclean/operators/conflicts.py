"""Detect keys with conflicting values in columns that should be constant per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    negative,
    struct,
    xxhash64,
)

from starclean.operators.columns import LINE_NO, data_columns, quoted
from starclean.operators.lookup import lookup
from starclean.operators.profile import aggregate_per_column
from starclean.runtime.scratch import materialize


def count_values_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the row count (``uses``) and first ``line_no`` per key and value of ``column``."""
    return df.groupBy(*keys, column).agg(
        count("*").alias("uses"), F.min(LINE_NO).alias(LINE_NO)
    )


def summarize_conflicts(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the distinct count, first value and mode for each key with multiple values.

    ``counts_df`` comes from ``count_values_by_key``. It is re-aggregated because values normalized
    after counting may appear more than once. Ties for the mode go to the smallest value.
    """
    merged_counts_df = counts_df.groupBy(*keys, column).agg(
        F.sum("uses").alias("uses"), F.min(LINE_NO).alias(LINE_NO)
    )
    summary_df = merged_counts_df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        F.sum("uses").alias("row_count"),
        min_by(column, LINE_NO).alias("first_value"),
        min_by(column, struct(negative("uses"), column)).alias("commonest_value"),
        F.max("uses").alias("commonest_rows"),
    )
    return summary_df.filter("value_count > 1")


def find_conflicting_rows(
    df: DataFrame, key: str, column: str, count_col: str
) -> DataFrame:
    """Return the distinct rows whose ``key`` has multiple non-null values of ``column``.

    The number of distinct values is added as ``count_col``.
    """
    distinct_df = materialize(df.distinct().withColumn("_row", xxhash64(*df.columns)))
    counts_df = distinct_df.groupBy(key).agg(count_distinct(column).alias(count_col))
    conflicts_df = materialize(counts_df.filter(col(count_col) > 1))
    joined_df = lookup(distinct_df, conflicts_df, [key], spread_by="_row")
    return joined_df.filter(isnotnull(count_col)).select(*df.columns, count_col)


def count_conflicts_by_column(df: DataFrame, key: str) -> DataFrame:
    """Count non-null ``repeated_keys`` and the ``changed_keys`` among them, per non-key column.

    A key is changed if its rows differ in the column, treating null as a regular value.
    Values are compared by 64-bit hash, so the aggregation state per key has a fixed size.
    """
    columns = [name for name in data_columns(df.columns) if name != key]
    hashes = {name: xxhash64(quoted(name)) for name in columns}
    conflict_flags = (
        F.min(value_hash) != F.max(value_hash) for value_hash in hashes.values()
    )
    key_stats_df = (
        df.filter(isnotnull(key)).groupBy(key).agg(count("*"), *conflict_flags)
    )
    duplicate_keys_df = key_stats_df.toDF(key, "_rows", *columns).filter("_rows > 1")
    return aggregate_per_column(
        duplicate_keys_df,
        columns,
        repeated_keys="count(*)",
        changed_keys="count_if({0})",
    )
