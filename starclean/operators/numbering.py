"""Consecutive row numbers and rankings without sorting the full table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
)

from starclean.runtime.scratch import materialize

RANGE_ID_COL = "_range"
_SLOT_COL = "_slot"

SortOrder = Sequence[Column | str]


def range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and record each row's range partition ID in ``RANGE_ID_COL``.

    Partitioning uses the full sort key, so a skewed leading value spans many partitions. Spark
    picks the boundaries by sampling; the checkpoint keeps them stable for all downstream reads.
    """
    position_cols = {
        RANGE_ID_COL: spark_partition_id(),
        _SLOT_COL: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after`` + 1. ``order_by`` must have no ties.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = range_partition_and_sort(df, order_by)
    range_stats = sorted(
        sorted_df.groupBy(RANGE_ID_COL).agg(F.min(_SLOT_COL), count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][RANGE_ID_COL] + 1 if range_stats else 1)
    next_number = after + 1
    for range_id, first_row_id, row_count in range_stats:
        offsets[range_id] = next_number - first_row_id
        next_number += row_count
    # One string literal is far cheaper to plan than a literal for each of thousands of partitions.
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return sorted_df.withColumn(
        output_col, col(_SLOT_COL) + get(offset_array, RANGE_ID_COL)
    ).drop(RANGE_ID_COL, _SLOT_COL)


def get_top_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")
