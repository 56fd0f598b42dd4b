"""One pass of the incremental load: stage the changes for a group of batches without committing."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from starclean.plans.orders import rules, staging
from starclean.plans.orders.inputs import ORDER_TIME_COLUMNS, fingerprint_batches
from starclean.plans.orders.masters import get_max_key, build_key_counter
from starclean.plans.orders.policies import FactPolicy
from starclean.plans.orders.run_log import BatchSummary, stage_log_entries, utc_now
from starclean.plans.orders.schema import BATCH_PREFIX
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize_large
from starclean.sources.warehouse import TableChange, Warehouse

# Raw columns needed only for quarantined rows; valid rows use surrogate keys and parsed values.
_RAW_COLUMNS = (
    "customer_id",
    "product_id",
    "order_time_text",
    *ORDER_TIME_COLUMNS,
    *rules.METRIC_COLUMNS,
)


class StagedBatch(NamedTuple):
    """A batch ready to commit: its input fingerprint, summary, table changes and key counters."""

    batch_no: int
    fingerprint: str | None
    summary: BatchSummary
    changes: Mapping[str, TableChange]
    counters: Mapping[str, dict]


def stage_batches(
    warehouse: Warehouse,
    orders: DataFrame,
    batch_sizes: Mapping[int, int],
    policy: FactPolicy,
) -> list[StagedBatch]:
    """Stage each batch's facts, rejects, dates and log entry; return the batches in commit order."""
    started_at = utc_now()
    orders = orders.filter(col("batch_no").isin(*batch_sizes))
    priced_orders, rejected_orders = _validate(warehouse, orders)
    last_quarantine_id = get_max_key(warehouse, "quarantine")
    facts, rejects, daily_counts, last_run_id, fingerprints = together(
        warehouse.spark,
        lambda: policy.stage(warehouse, priced_orders),
        lambda: staging.stage_rejects(warehouse, rejected_orders, last_quarantine_id),
        lambda: staging.count_orders_per_day(priced_orders),
        lambda: get_max_key(warehouse, "run_log"),
        lambda: fingerprint_batches(orders),
    )
    dates, valid_counts, folder_row_counts = together(
        warehouse.spark,
        lambda: staging.stage_new_dates(warehouse, daily_counts),
        lambda: staging.count_orders_per_batch(daily_counts),
        lambda: warehouse.folder_rows(staging.list_changed_folders(facts, rejects)),
    )
    table_changes = {"fact_sales": facts, "quarantine": rejects, "dim_date": dates}
    batches = []
    for run_id, batch_no in enumerate(sorted(batch_sizes), last_run_id + 1):
        changes = {
            name: by_batch.get(batch_no, TableChange())
            for name, by_batch in table_changes.items()
        }
        summary = BatchSummary(
            run_id=run_id,
            batch_name=f"{BATCH_PREFIX}{batch_no}",
            started_at=started_at,
            ended_at=utc_now(),
            rows_extracted=batch_sizes[batch_no],
            rows_valid=valid_counts[batch_no],
            rows_rejected=changes["quarantine"].growth(folder_row_counts),
            rows_loaded=changes["fact_sales"].growth(folder_row_counts),
        )
        last_quarantine_id += summary.rows_rejected
        counter = build_key_counter(
            "quarantine", changes["quarantine"], last_quarantine_id
        )
        batches.append(
            StagedBatch(batch_no, fingerprints.get(batch_no), summary, changes, counter)
        )
    return _with_log_entries(warehouse, batches)


def _validate(warehouse: Warehouse, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate orders against the stored dimensions and return priced valid rows and rejects."""
    dimensions = warehouse.read("dim_customer"), warehouse.read("dim_product")
    raw_if_rejected = {
        name: when(isnotnull("reason_code"), col(name)) for name in _RAW_COLUMNS
    }
    validated = rules.check_orders(
        orders, *dimensions, keep=[*ORDER_TIME_COLUMNS, "discount_defaulted"]
    )
    validated = materialize_large(validated.withColumns(raw_if_rejected))
    valid_orders, rejected_orders = rules.split_valid_and_rejected(validated)
    return rules.price_orders(valid_orders), rejected_orders


def _with_log_entries(
    warehouse: Warehouse, batches: list[StagedBatch]
) -> list[StagedBatch]:
    entries = stage_log_entries(warehouse, [batch.summary for batch in batches])
    return [
        batch._replace(
            changes={**batch.changes, "run_log": entry},
            counters={
                **batch.counters,
                **build_key_counter("run_log", entry, batch.summary.run_id),
            },
        )
        for batch, entry in zip(batches, entries, strict=True)
    ]
