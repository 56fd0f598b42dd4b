"""Streaming jobs for order batches. Batches must arrive in ascending order, any number at a time.

Order IDs must be retained indefinitely, so state is kept in warehouse tables rather than in a
watermarked state store. Batch headers and master data are fixed when the stream starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starclean.operators.columns import conform_to_schema
from starclean.plans.orders import load, rules, staging
from starclean.plans.orders.inputs import align_batches, count_rows_per_batch
from starclean.plans.orders.schema import FACT_SALES
from starclean.runtime.scratch import materialize_large
from starclean.sources.warehouse import TableChange, Warehouse
from starclean.streaming.arrivals import (
    BatchFeed,
    exactly_once_sink,
    foreach_batch_sink,
)

STREAM_JOB = "order_stream"

DAILY_SALES = "daily_sales"
_DAILY_KEY_SCHEMA = {"date_key": "int", "sales_channel": "string"}
_TOTALS_SCHEMA = {
    "order_count": "bigint",
    "total_quantity": "bigint",
    "gross_sales": "decimal(38,2)",
    "net_sales": "decimal(38,2)",
}

# Tracks the orders already included in the daily totals, and each order's contribution.
COUNTED_ORDERS = "counted_orders"
_SALES_COLUMNS = ("sales_channel", "quantity", "gross_amount", "net_amount")
_COUNTED_ORDERS_SCHEMA = {
    name: FACT_SALES[name] for name in ("order_id", "date_key", *_SALES_COLUMNS)
}


def load_order_stream(
    feed: BatchFeed,
    sheets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    location: str,
    options: load.LoadOptions = load.DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Load a feed of order batches, producing the same warehouse state as the batch job.

    Each micro-batch is a separate load run. If Spark replays one after a restart, order batches
    that were already committed are skipped.
    """
    load.initialize_warehouse(
        Warehouse(sheets.sparkSession, location), customers, products, options.policy
    )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = feed.rows_of(batch_df)
        aligned_df = align_batches(orders_df, sheets)
        batch_sizes = count_rows_per_batch(orders_df)
        load.load_batches(
            warehouse, aligned_df, batch_sizes, STREAM_JOB, str(batch_id), options
        )

    return foreach_batch_sink(feed.arrivals, location, STREAM_JOB, process_batch)


def track_daily_sales(
    feed: BatchFeed,
    sheets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    location: str,
) -> DataStreamWriter:
    """Incrementally aggregate a feed of order batches into ``daily_sales`` by day and channel.

    Each order is counted once, under its order date, consistent with the insert-only load.
    ``customers`` and ``products`` are dimension tables with their keys already assigned.
    """
    summary_schema = {**_DAILY_KEY_SCHEMA, **_TOTALS_SCHEMA}
    Warehouse(sheets.sparkSession, location).create_if_absent(
        {DAILY_SALES: summary_schema, COUNTED_ORDERS: _COUNTED_ORDERS_SCHEMA}
    )

    def stage_changes(
        warehouse: Warehouse, batch_df: DataFrame
    ) -> dict[str, TableChange]:
        aligned_df = align_batches(feed.rows_of(batch_df), sheets)
        checked_df = rules.check_orders(aligned_df, customers, products)
        valid_df, _ = rules.split_valid_and_rejected(checked_df)
        columns = ["order_ts", *_SALES_COLUMNS]
        priced_df = materialize_large(
            rules.price_orders(valid_df).select(*rules.VERSION_COLUMNS, *columns)
        )
        new_orders_df = staging.find_new_orders(
            warehouse, COUNTED_ORDERS, priced_df, columns
        )
        staged_folder = warehouse.write(
            COUNTED_ORDERS, conform_to_schema(new_orders_df, _COUNTED_ORDERS_SCHEMA)
        )
        totals_df = _add_to_totals(
            warehouse.read(DAILY_SALES),
            warehouse.read_folders([staged_folder], _COUNTED_ORDERS_SCHEMA),
        )
        return {
            COUNTED_ORDERS: TableChange([staged_folder]),
            DAILY_SALES: warehouse.stage_replacement(
                DAILY_SALES, conform_to_schema(totals_df, summary_schema)
            ),
        }

    return exactly_once_sink(feed.arrivals, location, DAILY_SALES, stage_changes)


def _add_to_totals(totals_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    increments_df = orders_df.selectExpr(
        *_DAILY_KEY_SCHEMA,
        "1 AS order_count",
        "quantity AS total_quantity",
        "gross_amount AS gross_sales",
        "net_amount AS net_sales",
    )
    grouped = totals_df.unionByName(increments_df).groupBy(*_DAILY_KEY_SCHEMA)
    return grouped.agg(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA))
