"""Incremental load of order batches into a star schema.

Invalid rows are quarantined instead of failing the load. A batch's facts, dates, rejects and run
log entry are committed atomically, along with a checkpoint that marks the batch as completed. An
interrupted run can therefore resume from warehouse state alone, without data loss or duplicates.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starclean.plans.orders import inputs, masters
from starclean.plans.orders.passes import stage_batches
from starclean.plans.orders.policies import INSERT_ONLY, FactPolicy
from starclean.plans.orders.run_log import BatchSummary
from starclean.plans.orders.schema import PRIMARY_KEYS
from starclean.runtime.parallel import run_concurrently
from starclean.sources.csv_export import export_csv, append_to_export
from starclean.sources.warehouse import Warehouse
from starclean.sources.workbooks import read_workbook_folder

log = logging.getLogger(__name__)

BATCH_JOB = "order_load"
AUDIT_TABLES = ("quarantine", "run_log")
_EXPORT_PATHS = "export_paths"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for an incremental load.

    ``policy`` controls how later versions of stored orders are handled. ``gate`` is a quality check
    called after each batch is staged and before it is logged; if it raises, the load aborts without
    committing that batch. ``export_paths`` overrides where ``quarantine`` and ``run_log`` are exported.

    By default each batch is loaded and timed separately. With a higher ``batches_per_pass``, batches
    in a pass share one scan and shuffle, are committed individually, and log the pass's timings.
    """

    policy: FactPolicy = INSERT_ONLY
    batches_per_pass: int = 1
    gate: Callable[[BatchSummary], None] | None = None
    export_paths: Mapping[str, str] = field(default_factory=dict)


DEFAULT_OPTIONS = LoadOptions()
# For loading many batches at once, where throughput matters more than per-batch timings.
BACKFILL_OPTIONS = LoadOptions(batches_per_pass=16)


class LoadStopped(RuntimeError):
    """Raised when a quality gate aborts the load. A rerun resumes from the uncommitted batch."""


def run_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Warehouse:
    """Run the end-to-end warehouse load from a directory of order and master tables."""
    return load_orders(
        Warehouse(spark, warehouse),
        inputs.read_input_from_tables(spark, source),
        options,
    )


def run_workbook_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Warehouse:
    """Run the end-to-end warehouse load from a directory of XLSX workbooks."""
    order_input = inputs.read_input_from_workbooks(read_workbook_folder(spark, source))
    return load_orders(Warehouse(spark, warehouse), order_input, options)


def load_orders(
    warehouse: Warehouse,
    order_input: inputs.OrderInput,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Warehouse:
    """Initialize the warehouse, load every batch and export the audit tables.

    Resumes the last run if it was interrupted, skipping only completed batches whose input is
    unchanged. Reloading any other batch does not duplicate facts, but does write its rejects and
    log entry again. Export paths are persisted in the warehouse, so they only need to be set once.
    """
    initialize_warehouse(
        warehouse, order_input.customers, order_input.products, options.policy
    )
    if paths := options.export_paths:
        saved_paths = warehouse.progress(_EXPORT_PATHS) or {}
        warehouse.commit(progress={_EXPORT_PATHS: {**saved_paths, **paths}})
    checkpoint = warehouse.progress(BATCH_JOB)
    job_run_id = checkpoint["run"] if checkpoint else uuid.uuid4().hex
    load_batches(
        warehouse,
        order_input.rows,
        order_input.batch_sizes,
        BATCH_JOB,
        job_run_id,
        options,
    )
    export_audit_tables(warehouse)
    if order_input.unreadable is not None:
        export_csv(
            order_input.unreadable, export_location(warehouse, "unreadable_files")
        )
    warehouse.commit(progress={BATCH_JOB: None})
    return warehouse


def initialize_warehouse(
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    policy: FactPolicy = INSERT_ONLY,
) -> None:
    """Create missing tables and seed empty dimensions."""
    masters.create_tables(warehouse, policy.schema)
    masters.seed_dimensions(
        warehouse, {"dim_customer": customers, "dim_product": products}
    )


def load_batches(
    warehouse: Warehouse,
    orders: DataFrame,
    batch_sizes: Mapping[int, int],
    job_name: str,
    job_run_id: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Commit each batch in ascending order, skipping unchanged ones this job run has completed."""
    checkpoint = warehouse.progress(job_name)
    completed = (
        dict(checkpoint["finished"])
        if checkpoint and checkpoint["run"] == job_run_id
        else {}
    )
    if completed:
        fingerprints = inputs.fingerprint_batches(
            orders.filter(col("batch_no").isin(*completed))
        )
        completed = {
            batch_no: saved
            for batch_no, saved in completed.items()
            if saved == fingerprints.get(batch_no)
        }
    pending = sorted(batch_sizes.keys() - completed.keys())
    for batch_numbers in batched(pending, options.batches_per_pass):
        sizes = {batch_no: batch_sizes[batch_no] for batch_no in batch_numbers}
        for batch in stage_batches(warehouse, orders, sizes, options.policy):
            if options.gate:
                options.gate(batch.summary)
            completed[batch.batch_no] = batch.fingerprint
            checkpoint = {"run": job_run_id, "finished": list(completed.items())}
            warehouse.commit(
                changes=batch.changes, progress={**batch.counters, job_name: checkpoint}
            )
            log.info("Finished %s", batch.summary)


def export_audit_tables(warehouse: Warehouse) -> None:
    """Append the quarantine and run log rows not yet exported to their CSV exports."""
    tables = {
        "quarantine": warehouse.read("quarantine"),
        "run_log": warehouse.read("run_log").coalesce(1),
    }

    def export_table(table: str, df: DataFrame) -> None:
        max_key = masters.get_max_key(warehouse, table)
        append_to_export(
            df, PRIMARY_KEYS[table], max_key, export_location(warehouse, table)
        )

    run_concurrently(warehouse.spark, export_table, tables)


def export_location(warehouse: Warehouse, table: str) -> str:
    """Return the stable CSV export path of an audit table, either configured or the default."""
    saved_paths = warehouse.progress(_EXPORT_PATHS) or {}
    return saved_paths.get(table, f"{warehouse.location}/exports/{table}")


def reject_rate_gate(max_percent: float) -> Callable[[BatchSummary], None]:
    """Build a gate that aborts on a batch reject rate above ``max_percent``, a sign of a bad feed."""

    def check_reject_rate(batch: BatchSummary) -> None:
        if 100 * batch.rows_rejected > max_percent * batch.rows_extracted:
            raise LoadStopped(
                f"{batch.batch_name}: {batch.rows_rejected} of {batch.rows_extracted} rows rejected"
            )

    return check_reject_rate
