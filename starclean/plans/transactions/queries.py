"""Cleaning steps and quality reports for the ``web_transactions`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from starclean.functions.dates import parse_timestamp
from starclean.functions.numbers import truncate
from starclean.functions.text import UNKNOWN
from starclean.operators.columns import LINE_NO, select_output_columns
from starclean.operators.conflicts import count_conflicts_by_column
from starclean.operators.dedup import COPIES_COL
from starclean.operators.numbering import get_top_rows
from starclean.operators.outliers import compute_exact_fences, compute_approx_fences
from starclean.operators.profile import flag_counts, value_counts
from starclean.plans.transactions import (
    audit,
    cleaning,
    identity,
    job,
    quality,
    repairs,
)
from starclean.plans.transactions.vocabulary import ORDER_STATUSES
from starclean.runtime.scratch import materialize_large, new_scratch_path
from starclean.sources.tables import read_for_parsing, read_table


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric columns (null if invalid); add an integer quantity and invalid value count."""
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in repairs.NUMERIC_COLUMNS)
    )
    parsed_df = repairs.with_numbers(
        _raw(spark, data_dir).withColumn("raw_cells", non_null_count)
    )
    derived_columns = {
        "quantity_whole": coalesce(truncate(col("quantity")), lit(0)),
        "junk_cells": col("raw_cells") - non_null_count,
    }
    return select_output_columns(
        parsed_df.withColumns(derived_columns),
        LINE_NO,
        *repairs.NUMERIC_COLUMNS,
        *derived_columns,
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each load time as a timestamp without time zone, or null if invalid."""
    load_ts = parse_timestamp(col("load_timestamp"))
    return _raw(spark, data_dir).select(LINE_NO, load_ts.alias("load_ts"))


def resolve_ambiguous_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate each order date's day and month using the load time, or impute the date."""
    resolved_df = repairs.with_resolved_date(_raw(spark, data_dir))
    return resolved_df.select(LINE_NO, "order_date", "is_order_date_imputed", "load_ts")


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from order date to load time and flag delays of more than a day."""
    delays_df = repairs.with_load_delay(
        repairs.with_resolved_date(_raw(spark, data_dir))
    )
    return delays_df.select(
        LINE_NO, "order_date", "load_ts", "load_delay_hours", "is_late"
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's gender, payment method and order status to standard labels."""
    standardized_df = repairs.with_standardized_labels(
        _raw(spark, data_dir), "gender", "payment_method"
    )
    return repairs.with_status(standardized_df).select(
        LINE_NO, *repairs.LABEL_STANDARDIZERS, "is_order_status_valid"
    )


def invalid_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose quantity is missing, unparseable or outside the range 1 to 20."""
    validated_df = repairs.with_quantity_check(
        repairs.with_numbers(_raw(spark, data_dir))
    )
    invalid_df = validated_df.filter("NOT is_quantity_valid")
    return select_output_columns(
        invalid_df, LINE_NO, "transaction_id", "quantity", "unit_price", "discount_rate"
    )


def reconcile_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row's recomputed amount with the original and flag mismatches."""
    amount_columns = [
        "transaction_amount",
        "transaction_amount_original",
        "expected_amount",
    ]
    reconciled_df = _read_reconciled(spark, data_dir)
    return select_output_columns(
        reconciled_df, LINE_NO, *amount_columns, "amount_diff", "is_amount_mismatch"
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for recomputed non-promotional amounts."""
    non_promo_df = _read_reconciled(spark, data_dir).filter(~cleaning.is_promotion())
    return select_output_columns(
        compute_exact_fences(non_promo_df, "expected_amount").drop("median")
    )


def iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``iqr_bounds`` with a quantile sketch and count the outliers."""
    non_promo_df = _read_reconciled(spark, data_dir).filter(~cleaning.is_promotion())
    amounts_df = materialize_large(non_promo_df.select("expected_amount"))
    fences_df = compute_approx_fences(amounts_df, "expected_amount")
    columns = ["value_count", "q1", "q3", "lower_fence", "upper_fence", "outlier_rows"]
    return select_output_columns(fences_df, *columns)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recomputed amount before and after capping. Promotions are not capped."""
    amounts_df = _read_reconciled(spark, data_dir).select(
        LINE_NO, "is_promotion", "transaction_amount"
    )
    columns = [
        LINE_NO,
        "transaction_amount_before_cap",
        "is_outlier",
        "transaction_amount",
    ]
    return select_output_columns(cleaning.cap_amounts(amounts_df), *columns)


def impute_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing emails and provinces from the same customer's other rows."""
    email_columns = [
        "customer_email",
        "customer_email_original",
        "is_email_imputed",
        "email_impute_flag",
    ]
    province_columns = [
        "province",
        "province_original",
        "is_province_imputed",
        "province_impute_flag",
    ]
    raw_df = read_table(spark, data_dir, "web_transactions")
    imputed_df = cleaning.impute_contacts(
        raw_df, cleaning.get_last_known_contacts(raw_df)
    )
    return imputed_df.selectExpr(
        LINE_NO, "customer_id", *email_columns, *province_columns
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose email maps to multiple names after imputation."""
    return identity.find_shared_email_conflicts(
        read_table(spark, data_dir, "web_transactions")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared email addresses."""
    return identity.cluster_accounts(read_table(spark, data_dir, "web_transactions"))


def dedup_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent transactions, returning each group's first row and row count."""
    deduped_df = cleaning.deduplicate_transactions(
        _raw(spark, data_dir), keep=["transaction_id"]
    )
    return deduped_df.select(LINE_NO, "transaction_id", COPIES_COL)


def resent_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the transactions that were re-sent with a different value."""
    return count_conflicts_by_column(
        read_table(spark, data_dir, "web_transactions"), "transaction_id"
    )


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table with its audit columns and export it as CSV to a new directory."""
    return select_output_columns(
        job.export_cleaned(
            _raw(spark, data_dir), new_scratch_path(spark, "transactions")
        )
    )


def transactions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight before/after quality metrics and export them as CSV to a new directory."""
    raw_df = job.preparse_dates(_raw(spark, data_dir))
    return job.export_report(
        raw_df, cleaning.clean_transactions(raw_df), new_scratch_path(spark, "quality")
    )


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned transactions by order status, most frequent first."""
    deduped_df = repairs.with_status(
        cleaning.deduplicate_transactions(_raw(spark, data_dir), keep=["order_status"])
    )
    sort_keys = [desc("row_count"), "order_status"]
    num_labels = len([*ORDER_STATUSES, UNKNOWN])
    ranked_df = get_top_rows(
        value_counts(deduped_df, "order_status"), sort_keys, num_labels
    )
    return ranked_df.select("order_status", "row_count", "place")


def audit_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned transactions with and without each audit flag set."""
    flags_df = cleaning.clean_transactions(_raw(spark, data_dir), cleaning.AUDIT_FLAGS)
    return flag_counts(flags_df, cleaning.AUDIT_FLAGS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot stats of cleaned amounts by promotion flag, before and after capping."""
    return select_output_columns(
        audit.compute_amount_boxplot_stats(
            cleaning.clean_amounts(_raw(spark, data_dir))
        )
    )


def lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving cleaned transactions."""
    deduped_df = cleaning.deduplicate_transactions(
        _raw(spark, data_dir), keep=["order_date", "load_ts"]
    )
    return select_output_columns(
        audit.summarize_lateness(repairs.with_load_delay(deduped_df))
    )


def cleaning_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue after each cleaning stage, and what would remain if email were required."""
    return select_output_columns(audit.build_revenue_bridge(_raw(spark, data_dir)))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw transaction pass rates for six quality dimensions by load month."""
    return select_output_columns(quality.build_scorecard(_raw(spark, data_dir)))


def date_ambiguity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order dates that were unambiguous, resolved by load time, guessed or imputed."""
    return audit.audit_date_ambiguity(_raw(spark, data_dir))


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw value with its standard label to expose unmapped values and false matches."""
    return audit.audit_label_mappings(read_table(spark, data_dir, "web_transactions"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "web_transactions")


def _read_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.with_reconciled_amount(repairs.with_numbers(_raw(spark, data_dir)))
