"""End-to-end cleaning job: read raw transactions, export the cleaned table and a quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starclean.operators.columns import LINE_NO
from starclean.plans.transactions.cleaning import clean_transactions
from starclean.plans.transactions.quality import quality_report
from starclean.plans.transactions.repairs import with_parsed_dates
from starclean.runtime.scratch import materialize, materialize_large
from starclean.sources.csv_export import export_csv
from starclean.sources.inputs import read_input
from starclean.sources.tables import WEB_TRANSACTIONS

CLEAN_EXPORT = "transactions_clean"
REPORT_EXPORT = "quality_report"


def preparse_dates(raw_df: DataFrame) -> DataFrame:
    """Parse dates once and materialize the result for reuse by cleaning and the quality report."""
    return materialize_large(with_parsed_dates(raw_df))


def export_cleaned(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Clean the transactions, overwrite their CSV export under ``output_dir`` and return them."""
    cleaned_df = clean_transactions(raw_df)
    # For CSV input the row position is a (file, record) pair, so cast it to fit one CSV field.
    export_df = cleaned_df.withColumn(LINE_NO, col(LINE_NO).cast("string"))
    export_csv(export_df, f"{output_dir}/{CLEAN_EXPORT}")
    return cleaned_df


def export_report(
    raw_df: DataFrame, cleaned_df: DataFrame, output_dir: str
) -> DataFrame:
    """Compute and return the quality report, overwriting its single CSV under ``output_dir``."""
    report_df = materialize(quality_report(raw_df, cleaned_df))
    export_csv(report_df.coalesce(1), f"{output_dir}/{REPORT_EXPORT}")
    return report_df


def run_cleaning(spark: SparkSession, source_path: str, output_dir: str) -> DataFrame:
    """Read Parquet or CSV from ``source_path``, write both exports and return the report."""
    raw_df = preparse_dates(read_input(spark, source_path, WEB_TRANSACTIONS))
    return export_report(raw_df, export_cleaned(raw_df, output_dir), output_dir)
