"""Exact quartiles of decimal columns of any size.

Spark's ``percentile`` gathers all distinct values of a group in one task. This module counts the
values, range-partitions them, and searches only the few partitions that contain a quartile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starclean.operators.numbering import RANGE_ID_COL, range_partition_and_sort

# Maps each output column to its quartile number k, the quantile at k / 4.
QUARTILES = {"q1": 1, "median": 2, "q3": 3}

# Digits before the decimal point in derived statistics, enough for any amount and its fences.
INTEGER_DIGITS = 28


def decimal_with_scale(scale: int) -> str:
    """Return the decimal type for derived statistics. Casting to it stops Spark reducing scale."""
    return f"decimal({INTEGER_DIGITS + scale},{scale})"


def compute_frequency_distribution(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` per group, sorted and materialized.

    Rows with a null in ``group_cols`` are excluded. Every statistic of the column can be derived
    from the result, so the input is read only once.
    """
    value = col(column)
    counts_df = df.groupBy(*group_cols, value.alias("value")).agg(
        count(value).alias("frequency")
    )
    # Filter on the count, not the value, so Spark doesn't parse the column again in the filter.
    non_null_df = counts_df.filter("frequency > 0").dropna(subset=list(group_cols))
    return range_partition_and_sort(non_null_df, [*group_cols, "value"])


def quartiles(distribution_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``value_count``, ``q1``, ``median`` and ``q3`` per group.

    ``distribution_df`` comes from ``compute_frequency_distribution``. The quantile at p lies at
    zero-based position (n - 1) * p and is linearly interpolated between the adjacent values.
    Without ``group_cols``, the result always has exactly one row.
    """
    range_window = Window.partitionBy(RANGE_ID_COL, *group_cols).orderBy("value")
    ranked_df = distribution_df.join(
        _find_quartile_ranges(distribution_df, group_cols), [RANGE_ID_COL, *group_cols]
    ).withColumn(
        "rank_after", col("rank_before") + F.sum("frequency").over(range_window)
    )
    scale = distribution_df.schema["value"].dataType.scale
    quartile_exprs = [
        _quartile(quartile_no, scale).alias(name)
        for name, quartile_no in QUARTILES.items()
    ]
    return ranked_df.groupBy(*group_cols).agg(
        expr("coalesce(max(value_count), 0) AS value_count"), *quartile_exprs
    )


def _quartile(quartile_no: int, scale: int) -> Column:
    """Build a quartile aggregate over ranked values. Positions are scaled by 4 to stay integers."""
    position = f"((value_count - 1) * {quartile_no})"
    lower = expr(f"min(value) FILTER (WHERE rank_after > {position} div 4)")
    upper = expr(f"min(value) FILTER (WHERE rank_after > ({position} + 3) div 4)")
    weight = expr(f"max({position}) % 4 * 0.25").cast("decimal(2,2)")
    delta = (upper - lower).cast(decimal_with_scale(scale))
    return (lower + delta * weight).cast(decimal_with_scale(scale + 2))


def _find_quartile_ranges(
    distribution_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the range partitions containing the values needed to interpolate each quartile.

    The window functions process only one row per range partition and group.
    """
    range_sizes_df = distribution_df.groupBy(RANGE_ID_COL, *group_cols).agg(
        F.sum("frequency").alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    size = col("size")
    range_offsets_df = range_sizes_df.withColumns(
        {
            "rank_before": F.sum(size).over(group_window.orderBy(RANGE_ID_COL)) - size,
            "value_count": F.sum(size).over(group_window),
        }
    )
    contains_quartile = " OR ".join(
        f"(value_count - 1) * {quartile_no} div 4 BETWEEN rank_before - 1 AND rank_before + size - 1"
        for quartile_no in QUARTILES.values()
    )
    return range_offsets_df.filter(contains_quartile).drop("size")
