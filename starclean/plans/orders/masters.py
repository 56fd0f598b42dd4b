"""Create the order warehouse tables and maintain the customer and product dimensions."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from starclean.operators.columns import LINE_NO, Schema, conform_to_schema
from starclean.operators.constraints import enforce_constraints, primary_key
from starclean.operators.dedup import deduplicate_by_key
from starclean.operators.numbering import with_row_number
from starclean.plans.orders.schema import FACT_SALES, PRIMARY_KEYS, TABLES
from starclean.runtime.parallel import run_concurrently, together
from starclean.sources.warehouse import TableChange, Warehouse

log = logging.getLogger(__name__)

NATURAL_KEYS = {"dim_customer": "customer_id", "dim_product": "product_id"}
_KEY_COUNTER_TEMPLATE = "last_key_of_{}"


def create_tables(warehouse: Warehouse, fact_schema: Schema = FACT_SALES) -> None:
    """Create any of the six warehouse tables that are missing. Existing tables keep their rows."""
    warehouse.create_if_absent({**TABLES, "fact_sales": fact_schema})


def seed_dimensions(
    warehouse: Warehouse, masters: Mapping[str, DataFrame]
) -> list[str]:
    """Seed each empty dimension from its master table and return the seeded table names.

    Surrogate keys are assigned in source order. If a master table has a null or duplicate natural
    key, ``ConstraintError`` is raised and nothing is stored.
    """
    spark = warehouse.spark
    to_seed = {
        table: master for table, master in masters.items() if warehouse.is_empty(table)
    }
    if not to_seed:
        return []
    constraints = {
        f"{NATURAL_KEYS[t]}_unique_not_null": primary_key(t, NATURAL_KEYS[t])
        for t in to_seed
    }
    _, dimensions = together(
        spark,
        lambda: enforce_constraints(to_seed, constraints),
        lambda: run_concurrently(spark, _keyed, to_seed),
    )
    warehouse.replace(dimensions)
    return list(to_seed)


def append_new_members(warehouse: Warehouse, table: str, additions: DataFrame) -> int:
    """Append the first record for each new natural key and return the number of rows added.

    Surrogate keys continue from the current maximum. Existing members are never updated.
    """
    natural_key = NATURAL_KEYS[table]
    candidates = deduplicate_by_key(
        additions.filter(isnotnull(natural_key)), natural_key
    )
    new_members = candidates.join(
        warehouse.read(table).select(natural_key), natural_key, "left_anti"
    )
    added_count = warehouse.append(
        table, _keyed(table, new_members, get_max_key(warehouse, table))
    )
    log.info("Appended %d rows to %s", added_count, table)
    return added_count


def get_max_key(warehouse: Warehouse, table: str) -> int:
    """Return the maximum primary key, used as the offset for new keys, or 0 for an empty table.

    Scans the table only if its latest folder was committed without a ``build_key_counter`` entry.
    """
    folders = warehouse.folders(table)
    if not folders:
        return 0
    counter = warehouse.progress(_KEY_COUNTER_TEMPLATE.format(table))
    if counter and counter["folder"] == folders[-1]:
        return counter["key"]
    [(max_key,)] = warehouse.read(table).select(F.max(PRIMARY_KEYS[table])).collect()
    return max_key or 0


def build_key_counter(
    table: str, change: TableChange, last_key: int
) -> dict[str, dict]:
    """Build the progress entry to commit with ``change``, recording ``last_key`` as the max key."""
    if not change.added:
        return {}
    return {
        _KEY_COUNTER_TEMPLATE.format(table): {
            "folder": change.added[-1],
            "key": last_key,
        }
    }


def _keyed(table: str, members: DataFrame, after: int = 0) -> DataFrame:
    order_by = [LINE_NO, NATURAL_KEYS[table]]
    return conform_to_schema(
        with_row_number(members, order_by, PRIMARY_KEYS[table], after), TABLES[table]
    )
