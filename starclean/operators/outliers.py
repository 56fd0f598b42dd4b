"""Outlier detection using Tukey's fences: 1.5 interquartile ranges below Q1 and above Q3."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)

from starclean.functions.flags import holds
from starclean.operators.lookup import lookup
from starclean.operators.quantiles import (
    decimal_with_scale,
    compute_frequency_distribution,
    quartiles,
)
from starclean.operators.sketches import MAX_SKETCHING_TASKS
from starclean.runtime.scratch import materialize

IQR_MULTIPLIER = "1.5"

# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add the exact ``iqr``, ``lower_fence`` and ``upper_fence`` from decimal ``q1`` and ``q3``."""
    scale = quartiles_df.schema["q1"].dataType.scale
    fence_type = decimal_with_scale(scale + 1)
    iqr = f"CAST(q3 - q1 AS {decimal_with_scale(scale)})"
    fence_offset = f"CAST({iqr} * {IQR_MULTIPLIER} AS {fence_type})"
    return quartiles_df.selectExpr(
        "*",
        f"{iqr} AS iqr",
        f"CAST(q1 - {fence_offset} AS {fence_type}) AS lower_fence",
        f"CAST(q3 + {fence_offset} AS {fence_type}) AS upper_fence",
    )


def compute_exact_fences(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, quartiles and fences of a column's non-null values."""
    return with_fences(quartiles(compute_frequency_distribution(df, column)))


def compute_approx_fences(
    df: DataFrame, column: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return fences from approximate quartiles and the exact count of ``outlier_rows`` beyond them.

    The input is scanned twice but never shuffled or sorted.
    """
    quartiles_df = df.coalesce(MAX_SKETCHING_TASKS).agg(
        count(column).alias("value_count"),
        percentile_approx(column, [0.25, 0.75], accuracy).alias("quartiles"),
    )
    stats = _collect_as_literals(
        with_fences(
            quartiles_df.selectExpr(
                "value_count", "quartiles[0] AS q1", "quartiles[1] AS q3"
            )
        )
    )
    is_outlier = _is_outside(col(column), stats["lower_fence"], stats["upper_fence"])
    return df.agg(count_if(is_outlier).alias("outlier_rows")).withColumns(stats)


def cap_to_fences(df: DataFrame, column: str, exempt: Column) -> DataFrame:
    """Clip ``column`` to its fences, adding ``is_outlier`` and ``<column>_before_cap``.

    ``exempt`` rows are excluded from the fence calculation and left unchanged. The lower cap is
    never below 0, so a slightly negative value can be clipped without being flagged. ``df`` is
    read twice.
    """
    value, is_eligible = col(column), ~holds(exempt)
    fences = _collect_as_literals(
        compute_exact_fences(df.filter(is_eligible), column).select(
            "lower_fence", "upper_fence"
        )
    )
    lower, upper = fences.values()
    capped = least(greatest(value, lower, lit(0)), upper)
    return df.withColumns(
        {
            f"{column}_before_cap": value,
            "is_outlier": is_eligible & _is_outside(value, lower, upper),
            column: when(is_eligible & isnotnull(value), capped).otherwise(value),
        }
    )


def compute_box_plot_stats(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return quartiles, whiskers (min/max within the fences) and ``outlier_count`` per group."""
    distribution_df = compute_frequency_distribution(df, column, group_cols)
    fences_df = materialize(with_fences(quartiles(distribution_df, group_cols)))
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    return (
        lookup(distribution_df, fences_df, group_cols, spread_by="value")
        .groupBy(*group_cols, "value_count", "q1", "median", "q3")
        .agg(
            expr(f"min(IF({within_fences}, value, NULL)) AS whisker_low"),
            expr(f"max(IF({within_fences}, value, NULL)) AS whisker_high"),
            expr(f"sum(IF({within_fences}, 0, frequency)) AS outlier_count"),
        )
    )


def _is_outside(value: Column, lower: Column, upper: Column) -> Column:
    return holds((value < lower) | (value > upper))


def _collect_as_literals(single_row_df: DataFrame) -> dict[str, Column]:
    """Collect a single-row aggregate and return its values as typed literals."""
    [row] = single_row_df.collect()
    return {name: lit(row[name]).cast(dtype) for name, dtype in single_row_df.dtypes}
