"""Compute and stage warehouse inserts for multiple batches.

A batch depends on earlier batches only through first-write-wins deduplication, so all pending
batches can share one scan, one shuffle and one comparison with the existing facts. Output is
partitioned into per-batch folders, which are not visible to readers until that batch is committed.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from starclean.operators.columns import LINE_NO, Schema, conform_to_schema
from starclean.operators.dimensions import with_calendar_attributes
from starclean.operators.lookup import prune_by_batch_keys, filter_by_keys
from starclean.operators.numbering import with_row_number
from starclean.plans.orders import rules
from starclean.plans.orders.schema import (
    DIM_DATE,
    FACT_SALES,
    QUARANTINE_EXTENDED,
    batch_name,
)
from starclean.runtime.scratch import materialize
from starclean.sources.warehouse import TableChange, Warehouse

# Uncommitted changes to one table, keyed by batch number. Batches with no changes are omitted.
BatchChanges = dict[int, TableChange]


def stage_rejects(
    warehouse: Warehouse, rejected_df: DataFrame, last_id: int
) -> BatchChanges:
    """Stage rejected rows, assigning sequential quarantine IDs after the stored ``last_id``."""
    lineage_columns = {
        "source_batch": batch_name(col("batch_no")),
        "source_line": col(LINE_NO),
    }
    columns = [name for name in QUARANTINE_EXTENDED if name != "quarantine_id"]
    quarantine_df = rejected_df.withColumns(lineage_columns).selectExpr(
        "batch_no", *columns
    )
    numbered_df = with_row_number(
        quarantine_df, ["batch_no", "source_line"], "quarantine_id", last_id
    )
    return write_by_batch(warehouse, "quarantine", numbered_df, QUARANTINE_EXTENDED)


def count_orders_per_day(priced_df: DataFrame) -> DataFrame:
    """Count deduplicated orders per batch and ``full_date``, and materialize the result."""
    versions_df = rules.collapse_versions_per_batch(priced_df, ["order_ts"])
    grouped_by_day = versions_df.groupBy(
        "batch_no", to_date("order_ts").alias("full_date")
    )
    return materialize(grouped_by_day.agg(count("*").alias("orders")))


def count_orders_per_batch(daily_counts_df: DataFrame) -> Counter[int]:
    """Sum the output of ``count_orders_per_day`` by batch."""
    return Counter(dict(daily_counts_df.groupBy("batch_no").sum("orders").collect()))


def stage_new_dates(warehouse: Warehouse, daily_counts_df: DataFrame) -> BatchChanges:
    """Stage each date missing from ``dim_date`` under the first batch with an order on that date."""
    unmatched_df = daily_counts_df.join(
        warehouse.read("dim_date").select("full_date"), "full_date", "left_anti"
    )
    dates_df = unmatched_df.groupBy("full_date").agg(
        F.min("batch_no").alias("batch_no")
    )
    return write_by_batch(
        warehouse, "dim_date", with_calendar_attributes(dates_df, "date_key"), DIM_DATE
    )


def find_new_orders(
    warehouse: Warehouse, table: str, priced_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the first version of each order missing from ``table``, with its ``date_key``.

    The scan of stored IDs is pruned using the batch's IDs, and is shuffled only for a large batch.
    """
    orders_df = rules.with_date_key(rules.get_first_versions(priced_df, columns))
    if not warehouse.folders(table):
        return orders_df
    return orders_df.join(
        find_existing_order_ids(warehouse, table, priced_df), "order_id", "left_anti"
    )


def find_existing_order_ids(
    warehouse: Warehouse, table: str, orders_df: DataFrame
) -> DataFrame:
    """Return the ``order_id`` values in ``orders_df`` that already exist in ``table``."""
    ids_df = orders_df.select("order_id").dropna()
    return filter_by_keys(
        prune_by_batch_keys(
            warehouse.read(table).select("order_id"), ids_df, "order_id"
        ),
        ids_df,
    )


def stage_new_facts(warehouse: Warehouse, priced_df: DataFrame) -> BatchChanges:
    """Stage each order missing from ``fact_sales`` under the first batch with a valid version of it."""
    facts_df = find_new_orders(
        warehouse, "fact_sales", priced_df, rules.FACT_VALUE_COLUMNS
    )
    return write_by_batch(warehouse, "fact_sales", facts_df, FACT_SALES)


def write_by_batch(
    warehouse: Warehouse, table: str, df: DataFrame, schema: Schema
) -> BatchChanges:
    """Write the schema's columns, partitioned by ``batch_no`` and sorted by the first column."""
    output_df = conform_to_schema(df, {**schema, "batch_no": "bigint"})
    output_df = output_df.sortWithinPartitions("batch_no", next(iter(schema)))
    folders = warehouse.write_split(table, output_df, "batch_no")
    return {
        int(batch_no): TableChange([folder]) for batch_no, folder in folders.items()
    }


def list_changed_folders(*table_changes: BatchChanges) -> list[str]:
    """List all folders added or dropped by any batch."""
    changes = (
        change for batch_changes in table_changes for change in batch_changes.values()
    )
    return sorted(
        {folder for added, dropped in changes for folder in (*added, *dropped)}
    )
