"""Data quality metrics for transactions: a before/after cleaning report and a monthly scorecard.

Quality flags are computed map-side, so the shuffle carries flags and a row hash for deduplication
instead of full rows. Raw numeric columns are validated after the shuffle, because parsing
everything in one stage would make codegen emit a method too large for the JVM to compile.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, to_date

from starclean.functions.dates import hours_since_midnight
from starclean.functions.flags import holds
from starclean.functions.money import total_after_discount_rate
from starclean.functions.numbers import percentage
from starclean.operators.columns import data_columns, digest, unpivot_groups
from starclean.plans.transactions import repairs
from starclean.plans.transactions.vocabulary import ORDER_STATUSES

# Quality report metric -> SQL expression for the rows it counts in each duplicate group.
REPORT_METRICS = {
    "Total Rows": "copies",
    "Missing Customer Email": "IF(lacks_email, copies, 0)",
    "Exact Duplicate Rows": "copies - 1",
    "Invalid Order Dates": "IF(has_bad_date, copies, 0)",
    "Mismatched Transaction Amounts": "IF(is_amount_mismatch, copies, 0)",
    "Outliers Capped (Non-Promo)": "IF(is_capped, copies, 0)",
    "Late Data Loads (>24h)": "IF(is_late, copies, 0)",
    "Invalid Order Statuses": "IF(has_standard_status, 0, copies)",
}

# Scorecard dimension -> SQL expression for the number of failing rows in each duplicate group.
SCORECARD_DIMENSIONS = {
    "completeness": "IF(is_complete, 0, copies)",
    "uniqueness": "copies - 1",
    "consistency": "IF(is_standard, 0, copies)",
    "validity": "IF(is_quantity_valid AND is_order_status_valid, 0, copies)",
    "accuracy": "IF(is_amount_mismatch, copies, 0)",
    "timeliness": "IF(is_late, copies, 0)",
}


def quality_report(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Compute ``REPORT_METRICS`` before and after cleaning, with a change status for each."""
    raw_flags_df = _flag_raw_rows(raw_df).withColumn("is_raw", lit(True))
    flags_df = raw_flags_df.unionByName(
        _flag_cleaned_rows(cleaned_df).withColumn("is_raw", lit(False))
    )
    counts = {
        metric: {
            "count_before": expr(
                f"coalesce(sum({count_expr}) FILTER (WHERE is_raw), 0)"
            ),
            "count_after": expr(
                f"coalesce(sum({count_expr}) FILTER (WHERE NOT is_raw), 0)"
            ),
        }
        for metric, count_expr in REPORT_METRICS.items()
    }
    return unpivot_groups(flags_df, "metric", counts).selectExpr(
        "*",
        """CASE WHEN count_after = count_before THEN 'unchanged'
                WHEN count_after = 0 THEN 'cleared'
                WHEN count_after < count_before THEN 'reduced'
                ELSE 'increased' END AS status""",
    )


def build_scorecard(raw_df: DataFrame) -> DataFrame:
    """Compute raw row counts, failure counts and pass rates by load month and quality dimension."""
    label_checks = (
        standardize(col(name)) == col(name)
        for name, standardize in repairs.LABEL_STANDARDIZERS.items()
    )
    flagged_df = (
        _with_digest(raw_df)
        .withColumn("is_standard", holds(reduce(and_, label_checks)))
        .transform(repairs.with_resolved_date)
        .transform(repairs.with_load_delay)
    )
    group_columns = [
        expr(
            "coalesce(substring_index(string(date(load_ts)), '-', 2), 'unknown') AS load_month"
        ),
        expr("customer_email IS NOT NULL AND province IS NOT NULL AS is_complete"),
        "is_standard",
        "is_late",
    ]
    deduped_df = (
        _deduplicate_with_counts(
            flagged_df, *group_columns, "order_status", *repairs.NUMERIC_COLUMNS
        )
        .transform(repairs.with_status)
        .transform(repairs.with_numbers)
        .transform(repairs.with_quantity_check)
        .transform(repairs.with_reconciled_amount)
    )
    monthly_df = deduped_df.groupBy("load_month").agg(
        F.sum("copies").alias("row_count"),
        *(
            expr(f"sum({count_expr}) AS {name}")
            for name, count_expr in SCORECARD_DIMENSIONS.items()
        ),
    )
    by_dimension = {name: {"failing_rows": col(name)} for name in SCORECARD_DIMENSIONS}
    scores_df = unpivot_groups(
        monthly_df, "dimension", by_dimension, "load_month", "row_count"
    )
    pass_pct = percentage(expr("row_count - failing_rows"), col("row_count")).alias(
        "pass_pct"
    )
    return scores_df.select(
        "load_month", "dimension", "row_count", "failing_rows", pass_pct
    )


def _with_digest(df: DataFrame) -> DataFrame:
    hash_columns = (
        name
        for name in data_columns(df.columns)
        if name not in repairs.PARSED_DATE_COLUMNS
    )
    return df.withColumn("_digest", digest(hash_columns))


def _deduplicate_with_counts(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Deduplicate by row hash and ``group_columns``, counting occurrences in ``copies``."""
    return df.groupBy("_digest", *group_columns).agg(count("*").alias("copies"))


def _common_quality_flags() -> list[Column]:
    return [
        isnull("customer_email").alias("lacks_email"),
        holds(col("order_status").isin(*ORDER_STATUSES)).alias("has_standard_status"),
    ]


def _flag_raw_rows(df: DataFrame) -> DataFrame:
    """Compute quality flags for raw rows. Lateness uses the unrepaired day-first order date."""
    delay_hours = hours_since_midnight(to_date("day_first"), col("load_ts"))
    deduped_df = _deduplicate_with_counts(
        repairs.resolve_order_date(repairs.with_parsed_dates(_with_digest(df))),
        *_common_quality_flags(),
        col("is_order_date_imputed").alias("has_bad_date"),
        repairs.is_late(delay_hours).alias("is_late"),
        *repairs.NUMERIC_COLUMNS,
    )
    reconciled_df = repairs.with_reconciled_amount(repairs.with_numbers(deduped_df))
    flagged_df = reconciled_df.select(
        *deduped_df.columns, "is_amount_mismatch", lit(False).alias("is_capped")
    )
    return flagged_df.drop(*repairs.NUMERIC_COLUMNS)


def _flag_cleaned_rows(df: DataFrame) -> DataFrame:
    """Flag cleaned rows, revalidating amounts because the audit flag refers to the originals."""
    uncapped = col("transaction_amount_before_cap")
    expected = total_after_discount_rate(
        col("quantity"), col("unit_price"), col("discount_rate")
    )
    return _deduplicate_with_counts(
        _with_digest(df),
        *_common_quality_flags(),
        isnull("order_date").alias("has_bad_date"),
        "is_late",
        repairs.is_amount_mismatch(uncapped, expected).alias("is_amount_mismatch"),
        holds(col("transaction_amount") != uncapped).alias("is_capped"),
    )
