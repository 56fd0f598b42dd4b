"""Table profiling. Each profile takes a single scan, regardless of the number of columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    element_at,
    expr,
    get,
    lit,
    posexplode,
)

from starclean.functions.dates import parse_year_last
from starclean.functions.numbers import percentage
from starclean.functions.text import text_shape
from starclean.operators.columns import literal_table, quoted, unpivot_groups
from starclean.operators.quantiles import (
    QUARTILES,
    compute_frequency_distribution,
    quartiles,
)


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, adding a leading ``table_name`` column."""
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **agg_templates: str
) -> DataFrame:
    """Return one row of SQL aggregates per ``column_name``, substituting the column for ``{0}``."""
    fields = ", ".join(
        f"{template} AS {name}" for name, template in agg_templates.items()
    )
    structs = ", ".join(f"struct({fields.format(quoted(name))})" for name in columns)
    exploded_df = df.selectExpr(f"array({structs}) AS figures").select(
        posexplode("figures")
    )
    return exploded_df.select(_column_name(columns), "col.*")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_table_results(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()}
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table's row count."""
    names, dtypes = map(list, zip(*df.dtypes, strict=True))
    position = array_position(lit(names), col("column_name")).cast("int")
    return aggregate_per_column(
        df, names, row_count="count(*)", non_null_count="count({0})"
    ).select(
        "column_name",
        position.alias("column_no"),
        element_at(lit(dtypes), position).alias("data_type"),
        "row_count",
        "non_null_count",
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of nulls in each column."""
    counts_df = aggregate_per_column(
        df, columns, total="count(*)", missing_count="count(*) - count({0})"
    )
    missing_pct = percentage(col("missing_count"), col("total"))
    return counts_df.withColumn("missing_pct", missing_pct).drop("total")


def flag_counts(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count the true and false values in each boolean column."""
    counts_df = aggregate_per_column(
        df, flags, true_rows="count_if({0})", false_rows="count_if(NOT {0})"
    )
    return counts_df.withColumnRenamed("column_name", "flag_name")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column.

    Values are shuffled as narrow (column, value) pairs. Multiple ``count_distinct`` calls in one
    aggregation would pad every pair to the width of the table.
    """
    stack_args = ", ".join(
        f"{index}, string({quoted(name)})" for index, name in enumerate(columns)
    )
    pairs_df = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (pos, value)")
        .dropna()
        .distinct()
    )
    counts_df = value_counts(
        pairs_df.select(_column_name(columns)), "column_name", always=columns
    )
    return counts_df.withColumnRenamed("row_count", "distinct_count")


def value_counts(df: DataFrame, column: str, always: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` per value, including null. Absent ``always`` values get a 0."""
    counts_df = df.selectExpr(quoted(column), "1L AS row_count")
    if always:
        zero_counts = [(value, 0) for value in always]
        counts_df = counts_df.union(
            literal_table(df.sparkSession, dict(counts_df.dtypes), zero_counts)
        )
    return counts_df.groupBy(quoted(column)).agg(expr("sum(row_count) AS row_count"))


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row count and example value for each ``text_shape`` pattern in each column."""
    unpivoted_df = df.unpivot(
        [], list(map(quoted, columns)), "column_name", "value"
    ).dropna()
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    return counts_df.groupBy(
        "column_name", text_shape(col("value")).alias("shape")
    ).agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))


def profile_date_order(df: DataFrame, column: str) -> DataFrame:
    """Return one row counting a column's day-first, month-first and ambiguous numeric dates.

    Dates that parse in only one order indicate the format. The ``ambiguous`` ones parse to two
    different dates, so choosing the wrong format would silently swap their day and month.
    """
    parsed_df = df.select(
        parse_year_last(col(column), day_first=True).alias("day_first"),
        parse_year_last(col(column), day_first=False).alias("month_first"),
    )
    return parsed_df.selectExpr(
        "count_if(day_first IS NOT NULL AND month_first IS NULL) AS day_first_only",
        "count_if(day_first IS NULL AND month_first IS NOT NULL) AS month_first_only",
        "count_if(day_first != month_first) AS ambiguous",
    )


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of duplicate counts for the key formed by ``columns``. Nulls compare equal.

    ``repeated_rows`` counts the rows after the first for each key, ``repeated_sets`` the keys that
    have duplicates, and ``null_key_rows`` the rows where all key columns are null.
    """
    quoted_cols = [quoted(name) for name in columns]
    all_null = " AND ".join(f"{name} IS NULL" for name in quoted_cols)
    return (
        df.groupBy(*quoted_cols)
        .agg(expr("count(*) AS _rows"))
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            "coalesce(sum(_rows - 1), 0) AS repeated_rows",
            "count_if(_rows > 1) AS repeated_sets",
            f"coalesce(sum(IF({all_null}, _rows, 0)), 0) AS null_key_rows",
        )
    )


def describe_numeric_columns(
    df: DataFrame, numeric_cols: Mapping[str, Column]
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per decimal column."""
    group_cols = ["column_name"]
    parsed_df = df.withColumns(dict(numeric_cols))
    unpivoted_df = unpivot_groups(
        parsed_df, "column_name", {name: {"number": col(name)} for name in numeric_cols}
    )
    distribution_df = compute_frequency_distribution(unpivoted_df, "number", group_cols)
    # Both broadcasts below have one row per profiled column.
    means_df = distribution_df.groupBy(*group_cols).agg(
        expr("double(sum(value * frequency)) / sum(frequency) AS mean")
    )
    sum_of_squares = "sum(frequency * pow(value - mean, 2))"
    stats_df = (
        distribution_df.join(broadcast(means_df), group_cols)
        .groupBy(*group_cols, "mean")
        .agg(
            expr(f"sqrt(try_divide({sum_of_squares}, sum(frequency) - 1)) AS std_dev"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    names_df = literal_table(
        df.sparkSession, {"column_name": "string"}, [(name,) for name in numeric_cols]
    )
    return (
        names_df.join(
            broadcast(
                stats_df.join(quartiles(distribution_df, group_cols), group_cols)
            ),
            group_cols,
            "left",
        )
        .fillna({"value_count": 0})
        .select(
            *group_cols,
            "value_count",
            "mean",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def _column_name(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), "pos").alias("column_name")
