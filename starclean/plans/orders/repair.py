"""Apply manual corrections to quarantined rows and load those that then pass validation.

A correction sets ``column_name`` to ``new_value`` in the source row ``order_line_no``.
The quarantine table is never modified, so it remains a record of the original input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    map_from_entries,
    max_by,
    struct,
)

from starclean.functions.flags import first_matching_label, holds
from starclean.operators.columns import LINE_NO
from starclean.operators.lookup import lookup
from starclean.plans.orders.inputs import align_columns
from starclean.plans.orders.replay import replay_rows, read_quarantined_rows
from starclean.runtime.scratch import materialize
from starclean.sources.tables import ORDER_FIELDS
from starclean.sources.warehouse import Warehouse

# The job name recorded in the run log, and the report tables for the most recent repair.
REPAIR_JOB = "quarantine_repair"
OUTCOMES = "repair_outcomes"
IGNORED = "ignored_repairs"

REPAIRABLE_COLUMNS = [
    name for name, data_type in ORDER_FIELDS.items() if data_type == "string"
]
_CELL_KEY = ("source_line", "column_name")


def repair_quarantine(warehouse: Warehouse, corrections_df: DataFrame) -> None:
    """Correct rejected rows and load the orders that become valid and aren't already stored.

    If a cell has multiple corrections, the last one is applied; a null clears the cell. The outcome
    of each corrected row is written to ``repair_outcomes``, and unapplied corrections to
    ``ignored_repairs``. Rerunning a repair, even after an interruption, never duplicates facts.
    """
    rejected_df = read_quarantined_rows(warehouse)
    keyed_df = corrections_df.withColumn(
        "source_line", col("order_line_no").cast("string")
    )
    latest_df = materialize(
        keyed_df.filter(col("column_name").isin(REPAIRABLE_COLUMNS))
        .groupBy(*_CELL_KEY)
        .agg(
            F.max(LINE_NO).alias("last_line"),
            max_by("new_value", LINE_NO).alias("value"),
        )
        .join(rejected_df, "source_line", "left_semi")
    )
    outcomes_df = replay_rows(
        warehouse, materialize(_apply_corrections(rejected_df, latest_df)), REPAIR_JOB
    )
    warehouse.replace(
        {OUTCOMES: outcomes_df, IGNORED: _find_ignored_corrections(keyed_df, latest_df)}
    )


def _apply_corrections(rejected_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    changes = map_from_entries(collect_list(struct("column_name", "value")))
    joined_df = rejected_df.join(
        latest_df.groupBy("source_line").agg(changes.alias("changes")), "source_line"
    )
    corrected_columns = {
        name: expr(
            f"IF(map_contains_key(changes, '{name}'), changes['{name}'], {name})"
        )
        for name in REPAIRABLE_COLUMNS
    }
    return align_columns(
        joined_df.withColumns(corrected_columns), holds(col("discount_defaulted"))
    )


def _find_ignored_corrections(
    corrections_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    reasons = {
        "unknown_column": ~holds(col("column_name").isin(REPAIRABLE_COLUMNS)),
        "no_rejected_row": isnull("last_line"),
        "superseded": col(LINE_NO) < col("last_line"),
    }
    joined_df = lookup(corrections_df, latest_df.drop("value"), _CELL_KEY)
    ignored_df = joined_df.withColumn("why", first_matching_label(reasons)).filter(
        "why IS NOT NULL"
    )
    return ignored_df.select(
        LINE_NO, "order_line_no", "column_name", "new_value", "why"
    )
