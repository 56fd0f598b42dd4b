"""Run the streaming jobs against a data folder, treating each table as a landing folder.

Each query runs its stream until all available input is processed and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.columns import select_output_columns
from starclean.plans.orders.inputs import read_masters_as_dimensions, read_masters
from starclean.plans.orders.load import BACKFILL_OPTIONS
from starclean.runtime.scratch import new_scratch_path
from starclean.sources.tables import (
    ORDER_BATCHES,
    RAW_SCHEMAS,
    read_table,
    table_location,
)
from starclean.sources.warehouse import Warehouse
from starclean.streaming import orders, store_logs, transactions
from starclean.streaming.arrivals import (
    BatchFeed,
    run_stream,
    watch_batches,
    watch_parquet,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all store CSV files and return the staging table."""
    location = new_scratch_path(spark, "staging")
    files = _watch_table(spark, data_dir, "csv_exports").filter("feed = 'store'")
    run_stream(store_logs.ingest_csv_files(files, location))
    return store_logs.read_staged_records(spark, location)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all store logs and return the first record for each sale."""
    location = new_scratch_path(spark, "first-sales")
    run_stream(
        store_logs.keep_first_sales(
            _watch_table(spark, data_dir, "store_logs"), location
        )
    )
    return Warehouse(spark, location).read(store_logs.FIRST_SALES)


def stream_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all online transactions and return late-arrival metrics per order date."""
    location = new_scratch_path(spark, "lateness")
    run_stream(
        transactions.monitor_lateness(
            _watch_table(spark, data_dir, "web_transactions"), location
        )
    )
    return select_output_columns(
        Warehouse(spark, location).read(transactions.LATENESS_BY_DAY)
    )


def incremental_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order batches and return the sales fact table."""
    location = new_scratch_path(spark, "orders")
    feed, sheets = _open_order_feed(spark, data_dir)
    masters = read_masters(spark, data_dir)
    run_stream(
        orders.load_order_stream(feed, sheets, *masters, location, BACKFILL_OPTIONS)
    )
    return select_output_columns(Warehouse(spark, location).read("fact_sales"))


def stream_daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all order batches and return sales totals per day and channel."""
    location = new_scratch_path(spark, "daily-sales")
    feed, sheets = _open_order_feed(spark, data_dir)
    run_stream(
        orders.track_daily_sales(
            feed, sheets, *read_masters_as_dimensions(spark, data_dir), location
        )
    )
    return select_output_columns(Warehouse(spark, location).read(orders.DAILY_SALES))


def _watch_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return watch_parquet(spark, table_location(data_dir, table), RAW_SCHEMAS[table])


def _open_order_feed(spark: SparkSession, data_dir: str) -> tuple[BatchFeed, DataFrame]:
    feed = watch_batches(
        spark, table_location(data_dir, "order_batches"), ORDER_BATCHES
    )
    return feed, read_table(spark, data_dir, "batch_sheets")
