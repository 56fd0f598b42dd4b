"""Queries that read CSV files and workbooks stored in a data directory's tables, and export CSV."""

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.columns import select_output_columns
from starclean.plans.orders.inputs import DATE_COLUMNS, ORDER_SHEET_PATTERN
from starclean.runtime.scratch import new_scratch_path
from starclean.sources import csv_export
from starclean.sources.csv_inference import infer_columns, parse_with_inferred_types
from starclean.sources.inputs import read_feed_files, read_feed_records
from starclean.sources.tables import ORDER_FIELDS, WEB_TRANSACTIONS, read_for_parsing
from starclean.sources.workbooks import SheetScan, scan_sheets


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records of the store feed as untrimmed strings."""
    return read_feed_records(spark, data_dir, "store")


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's columns: inferred type, completeness and, if numeric, sum."""
    files = read_for_parsing(spark, data_dir, "csv_exports")
    return select_output_columns(infer_columns(files, by=["feed"]).drop("column_no"))


def scan_csv_typed(spark: SparkSession, data_dir: str, feed: str = "shop") -> DataFrame:
    """Read a feed's CSV records with column names from the header and inferred types."""
    return parse_with_inferred_types(read_feed_files(spark, data_dir, feed))


def scan_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order sheet rows from the dealer workbooks as strings."""
    return _scan_order_sheets(spark, data_dir).rows()


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable workbooks that dealers must resend, with the error for each."""
    return _scan_order_sheets(spark, data_dir).unreadable()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the web transactions as CSV to a new scratch directory and read them back."""
    export_path = new_scratch_path(spark, "export")
    csv_export.export_csv(
        read_for_parsing(spark, data_dir, "web_transactions"), export_path
    )
    return csv_export.read_export(spark, export_path, WEB_TRANSACTIONS)


def _scan_order_sheets(spark: SparkSession, data_dir: str) -> SheetScan:
    workbooks = read_for_parsing(spark, data_dir, "order_workbooks")
    return scan_sheets(workbooks, ORDER_SHEET_PATTERN, list(ORDER_FIELDS), DATE_COLUMNS)
