"""Single-pass approximate profiling. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from starclean.operators.profile import aggregate_per_column

# Limit the number of scan tasks, because a single task merges all their sketches.
MAX_SKETCHING_TASKS = 10_000


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 15
) -> DataFrame:
    """Return each column's exact ``non_null_count`` and HyperLogLog distinct count estimate.

    The standard error is about 1 / sqrt(2 ** ``precision``), 0.6 percent by default. Values are
    hashed first, because the sketch ignores empty strings.
    """
    sketch_sql = (
        f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {precision})"
    )
    return aggregate_per_column(
        df.coalesce(MAX_SKETCHING_TASKS),
        columns,
        non_null_count="count({0})",
        approx_distinct=f"hll_sketch_estimate({sketch_sql})",
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return approximate counts of non-null values found in at least ``min_support`` of the rows.

    The sketch is sized to keep the count error below 20% of that threshold. Filtering at 75% of the
    threshold therefore keeps every frequent value and excludes all values below 50% of it.
    """
    top_k = math.ceil(2 / min_support)
    top_k_df = aggregate_per_column(
        df.coalesce(MAX_SKETCHING_TASKS),
        columns,
        total_rows="count(*)",
        frequent=f"approx_top_k(string({{0}}), {top_k}, {10 * top_k})",
    )
    candidates_df = top_k_df.selectExpr(
        "column_name", "inline(frequent) AS (raw_value, approx_count)", "total_rows"
    )
    is_frequent = col("approx_count") >= col("total_rows") * (0.75 * min_support)
    return candidates_df.filter(isnotnull("raw_value") & is_frequent)
