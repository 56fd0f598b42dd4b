"""Audit reports on how cleaning changed the transactions and which assumptions it made."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from starclean.functions.dates import parse_year_last
from starclean.functions.flags import first_matching_label
from starclean.functions.numbers import percentage
from starclean.operators.columns import unpivot_groups
from starclean.operators.outliers import compute_box_plot_stats
from starclean.operators.profile import value_counts
from starclean.plans.transactions import repairs
from starclean.plans.transactions.cleaning import clean_amounts

# Labels used in the lateness summary.
LATE_LABEL = f"Late (> {repairs.ON_TIME_HOURS} hrs)"
ON_TIME_LABEL = f"On-Time (<= {repairs.ON_TIME_HOURS} hrs)"

# How an order date was resolved. The first matching condition takes precedence.
DATE_OUTCOMES = {
    "unreadable": "day_first IS NULL",
    "after_load": "day_first > load_ts AND month_first > load_ts",
    "unambiguous": "day_first = month_first",
    "day_first_by_load": "month_first > load_ts",
    "month_first_by_load": "day_first > load_ts",
    "day_first_by_default": "true",
}

# Revenue bridge stages, as (weight, amount column). The weight is the number of rows that a cleaned
# row represents at that stage.
BRIDGE_STAGES = {
    "stated": ("copies", "transaction_amount_original"),
    "deduplicated": ("1", "transaction_amount_original"),
    "recomputed": ("1", "transaction_amount_before_cap"),
    "capped": ("1", "transaction_amount"),
    "email_required": ("tinyint(has_email)", "transaction_amount"),
}


def build_revenue_bridge(raw: DataFrame) -> DataFrame:
    """Compute row counts and revenue for all ``BRIDGE_STAGES`` in one pass over deduplicated rows.

    Duplicates have the same amount, so the raw total weights each row's amount by its ``copies``.
    """
    flagged = raw.withColumn("has_email", isnotnull("customer_email"))
    stage_metrics = {
        stage: {
            "stage_no": lit(stage_no),
            "row_count": expr(f"coalesce(sum({weight}), 0)"),
            "amount_count": expr(
                f"coalesce(sum(IF({amount} IS NULL, 0, {weight})), 0)"
            ),
            "total_amount": expr(f"coalesce(sum({amount} * {weight}), 0)").cast(
                "decimal(38,6)"
            ),
        }
        for stage_no, (stage, (weight, amount)) in enumerate(BRIDGE_STAGES.items(), 1)
    }
    return unpivot_groups(
        clean_amounts(flagged, keep=["has_email"]), "stage", stage_metrics
    ).select("stage_no", "stage", "row_count", "amount_count", "total_amount")


def compute_amount_boxplot_stats(capped: DataFrame) -> DataFrame:
    """Compute amount box plot statistics by promotion flag, ``before`` and ``after`` capping."""
    amounts = capped.selectExpr(
        "is_promotion",
        "transaction_amount_before_cap AS before",
        "transaction_amount AS after",
    ).unpivot("is_promotion", ["before", "after"], "stage", "amount")
    return compute_box_plot_stats(amounts, "amount", ["stage", "is_promotion"])


def summarize_lateness(df: DataFrame) -> DataFrame:
    """Return the count and percentage of rows loaded on time and late."""
    counts = df.selectExpr("count(*) AS total", "count_if(is_late) AS late")
    by_label = {
        ON_TIME_LABEL: {"row_count": expr("total - late")},
        LATE_LABEL: {"row_count": col("late")},
    }
    label_counts = unpivot_groups(counts, "label", by_label, "total").filter(
        "row_count > 0"
    )
    return label_counts.withColumn(
        "pct", percentage(col("row_count"), col("total"))
    ).drop("total")


def audit_date_ambiguity(raw: DataFrame) -> DataFrame:
    """Count the raw rows for each of the ``DATE_OUTCOMES``."""
    month_first = coalesce(
        parse_year_last(col("order_date"), day_first=False), "day_first"
    )
    parsed_dates = repairs.with_parsed_dates(raw).withColumn("month_first", month_first)
    outcomes = parsed_dates.select(first_matching_label(DATE_OUTCOMES).alias("outcome"))
    return value_counts(outcomes, "outcome", always=list(DATE_OUTCOMES))


def audit_label_mappings(raw: DataFrame) -> DataFrame:
    """Return each distinct raw value with its row count and label, standardizing each only once."""
    unpivoted = raw.unpivot(
        [], list(repairs.LABEL_STANDARDIZERS), "column_name", "raw_value"
    )
    column = col("column_name")
    value = col("raw_value")
    labels = [
        when(column == name, standardize(value))
        for name, standardize in repairs.LABEL_STANDARDIZERS.items()
    ]
    return unpivoted.groupBy(column, value).agg(
        coalesce(*labels).alias("label"), count("*").alias("row_count")
    )
