"""Reprocess quarantined rows after new dimension members have been added."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starclean.functions.flags import first_matching_label
from starclean.operators.columns import LINE_NO
from starclean.operators.lookup import lookup
from starclean.plans.orders import masters, rules, staging
from starclean.plans.orders.load import export_audit_tables
from starclean.plans.orders.run_log import BatchSummary, stage_log_entries, utc_now
from starclean.plans.orders.schema import QUARANTINE_EXTENDED, parse_batch_number
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize
from starclean.sources.warehouse import TableChange, Warehouse

# The job name recorded in the run log for a replay.
REPLAY_JOB = "quarantine_replay"

# Replay outcomes for a quarantined row. The first matching condition applies.
OUTCOME_CONDITIONS = {
    "rejected": "reason_code IS NOT NULL",
    "no_order_id": "order_id IS NULL",
    "already_loaded": "is_stored",
    "recovered": "true",
}


def read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Read the quarantine table as aligned order rows with ``old_reason`` and ``source_line``.

    Quarantine IDs preserve source order, so they are used as line numbers.
    """
    masters.create_tables(warehouse)
    quarantine_df = warehouse.read_folders(
        warehouse.folders("quarantine"), QUARANTINE_EXTENDED
    )
    return quarantine_df.withColumnRenamed("reason_code", "old_reason").withColumns(
        {
            LINE_NO: col("quarantine_id"),
            "batch_no": parse_batch_number(col("source_batch")),
        }
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Revalidate quarantined rows and load the orders that now pass and aren't already stored.

    Returns each quarantined row with its ``old_reason``, ``new_reason`` and ``outcome``. Existing
    facts are never updated, and the quarantine table is preserved as an audit trail. Intended for
    insert-only warehouses; for a warehouse that accepts corrections, reload the batches instead.
    """
    return replay_rows(warehouse, read_quarantined_rows(warehouse), REPLAY_JOB)


def replay_rows(
    warehouse: Warehouse, quarantine_df: DataFrame, job_name: str
) -> DataFrame:
    """Replay rows from ``read_quarantined_rows``, logged as ``job_name``. See ``replay_quarantine``."""
    existing_ids_df = staging.find_existing_order_ids(
        warehouse, "fact_sales", quarantine_df
    )
    dimensions = warehouse.read("dim_customer"), warehouse.read("dim_product")
    checked_df = rules.check_orders(
        quarantine_df, *dimensions, keep=["source_line", "old_reason"]
    )
    flagged_df = lookup(
        checked_df,
        materialize(existing_ids_df.selectExpr("order_id", "true AS is_stored")),
        ["order_id"],
    )
    outcomes_df = materialize(
        flagged_df.withColumn("outcome", first_matching_label(OUTCOME_CONDITIONS))
    )
    _load_recovered(warehouse, outcomes_df.filter("outcome = 'recovered'"), job_name)
    export_audit_tables(warehouse)
    return outcomes_df.selectExpr(
        f"{LINE_NO} AS quarantine_id",
        "source_line",
        "batch_no",
        "order_id",
        "old_reason",
        "reason_code AS new_reason",
        "outcome",
    )


def _load_recovered(
    warehouse: Warehouse, recovered_df: DataFrame, job_name: str
) -> None:
    """Append the recovered orders, any new dates and one run log entry in a single commit."""
    started_at = utc_now()
    [(row_count, order_count)] = recovered_df.selectExpr(
        "count(*)", "count(DISTINCT order_id)"
    ).collect()
    if not row_count:
        return
    priced_df = rules.price_orders(recovered_df)
    fact_changes, date_changes, last_run_id = together(
        warehouse.spark,
        lambda: staging.stage_new_facts(warehouse, priced_df),
        lambda: staging.stage_new_dates(
            warehouse, staging.count_orders_per_day(priced_df)
        ),
        lambda: masters.get_max_key(warehouse, "run_log"),
    )
    summary = BatchSummary(
        run_id=last_run_id + 1,
        batch_name=job_name,
        started_at=started_at,
        ended_at=utc_now(),
        rows_extracted=row_count,
        rows_valid=order_count,
        rows_rejected=0,
        rows_loaded=order_count,
    )
    [log_change] = stage_log_entries(warehouse, [summary])
    warehouse.commit(
        changes={
            "fact_sales": TableChange(staging.list_changed_folders(fact_changes)),
            "dim_date": TableChange(staging.list_changed_folders(date_changes)),
            "run_log": log_change,
        },
        progress=masters.build_key_counter("run_log", log_change, summary.run_id),
    )
