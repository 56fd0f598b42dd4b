"""Audit of the data that store log cleaning silently drops or overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by

from starclean.functions.flags import first_matching_label
from starclean.functions.money import total_after_discount_percent
from starclean.functions.text import UNKNOWN
from starclean.operators.columns import LINE_NO, to_struct, unpivot_groups
from starclean.operators.conflicts import summarize_conflicts, count_values_by_key
from starclean.operators.impute import first_where
from starclean.plans.store.cleaning import (
    DEFECT_CONDITIONS,
    VALIDATED_COLUMNS,
    deduplicate_logs,
    with_normalized_text,
    with_typed_values,
)
from starclean.plans.store.star import MEASURES
from starclean.runtime.scratch import materialize

KEPT_OUTCOME = "kept"
DUPLICATE_OUTCOME = "repeated_sale_id"

# Maps each dimension attribute to the natural key of its store or product.
NATURAL_KEYS = {
    "branch": "store_code",
    "province": "store_code",
    "region": "store_code",
    "category": "product_name",
}


def compute_row_funnel(logs_df: DataFrame) -> DataFrame:
    """Count the kept and dropped rows per store, broken down by drop reason.

    Every row is initially counted as a duplicate, then each sale's first row is reassigned to its
    actual outcome. This avoids ranking the rows within a sale id, which may be heavily skewed.
    """
    baseline_df = with_typed_values(logs_df).selectExpr(
        "store_code", f"'{DUPLICATE_OUTCOME}' AS outcome", "1 AS change"
    )
    deduplicated_df = deduplicate_logs(logs_df, "store_code", *VALIDATED_COLUMNS)
    adjustments_df = deduplicated_df.withColumn(
        "outcome", first_matching_label(DEFECT_CONDITIONS, KEPT_OUTCOME)
    ).selectExpr(
        "store_code",
        f"stack(2, outcome, 1, '{DUPLICATE_OUTCOME}', -1) AS (outcome, change)",
    )
    grouped = baseline_df.unionByName(adjustments_df).groupBy("store_code", "outcome")
    return grouped.agg(F.sum("change").alias("row_count")).filter("row_count > 0")


def find_dropped_corrections(logs_df: DataFrame) -> DataFrame:
    """Find sales dropped because their first row is invalid, although a later row is valid.

    Each result has the line number and ``defect`` of the first row, plus the first valid row.
    """
    correction_columns = [LINE_NO, "store_code", "sale_date", *MEASURES]
    flagged_df = with_typed_values(logs_df).withColumns(
        {
            "defect": first_matching_label(DEFECT_CONDITIONS),
            "correction": to_struct(correction_columns),
        }
    )
    sales_df = flagged_df.groupBy("sale_id").agg(
        F.min(LINE_NO).alias("first_line_no"),
        min_by("defect", LINE_NO).alias("defect"),
        first_where("correction", isnull("defect")),
    )
    dropped_df = sales_df.dropna().select(
        "sale_id", "first_line_no", "defect", "correction.*"
    )
    return dropped_df.withColumn(
        "total_amount", total_after_discount_percent(*map(col, MEASURES))
    )


def find_dimension_conflicts(logs_df: DataFrame) -> DataFrame:
    """Find stores and products with conflicting values for an attribute.

    The dimensions use the first value, which may be wrong if it is not also the most frequent.
    """
    deduplicated_df = deduplicate_logs(
        logs_df, "store_code", "product_name", *NATURAL_KEYS
    )
    column_groups = {
        attribute: {"natural_key": col(key), "value": col(attribute)}
        for attribute, key in NATURAL_KEYS.items()
    }
    keys = ["attribute", "natural_key"]
    # Aggregate first so each distinct raw value is normalized once per key instead of per row.
    value_counts_df = materialize(
        count_values_by_key(
            unpivot_groups(deduplicated_df, "attribute", column_groups, LINE_NO),
            keys,
            "value",
        )
    )
    known_df = with_normalized_text(value_counts_df, "value").filter(
        (col("value") != UNKNOWN) & (col("natural_key") != UNKNOWN)
    )
    return summarize_conflicts(known_df, keys, "value")
