"""Fact table write policies (insert-only or upsert) for orders that reappear in later batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starclean.operators.columns import Schema
from starclean.plans.orders import rules
from starclean.plans.orders.schema import CORRECTED_FACT_SALES, FACT_SALES
from starclean.plans.orders.staging import BatchChanges, stage_new_facts
from starclean.sources.merge import Upsert
from starclean.sources.warehouse import Warehouse


class FactPolicy(NamedTuple):
    """The fact table schema and the function that stages per-batch changes from priced orders."""

    schema: Schema
    stage: Callable[[Warehouse, DataFrame], BatchChanges]


def stage_corrections(warehouse: Warehouse, priced_orders: DataFrame) -> BatchChanges:
    """Stage an upsert of each batch's orders, ignoring versions older than the current ones."""
    versions = rules.with_date_key(
        rules.collapse_versions_per_batch(priced_orders, rules.FACT_VALUE_COLUMNS)
    )
    updates = versions.selectExpr(
        "*", "batch_no AS first_batch_no", "batch_no AS winning_batch_no"
    )
    sort_key = struct(*rules.version_sort_order(), "winning_batch_no")
    upsert = Upsert(
        warehouse, "fact_sales", "order_id", sort_key, keep_lowest=["first_batch_no"]
    )
    return upsert.stage_steps(updates, "batch_no")


# Keep the first stored version of an order and ignore later ones.
INSERT_ONLY = FactPolicy(FACT_SALES, stage_new_facts)

# Replace the entire stored row with a later batch's version, unless that version is older.
ACCEPT_CORRECTIONS = FactPolicy(CORRECTED_FACT_SALES, stage_corrections)
