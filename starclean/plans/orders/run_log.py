"""The run log: one row per completed batch, committed together with the batch's data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from starclean.operators.columns import literal_table
from starclean.plans.orders.schema import RUN_LOG
from starclean.sources.warehouse import TableChange, Warehouse

# Failed batches are never committed, so this is the only status ever stored.
SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class BatchSummary:
    """Load metrics for one batch. ``rows_valid`` counts distinct orders, not order versions."""

    run_id: int
    batch_name: str
    started_at: datetime
    ended_at: datetime
    rows_extracted: int
    rows_valid: int
    rows_rejected: int
    rows_loaded: int
    status: str = SUCCESS

    @property
    def rows_read(self) -> int:
        """The number of valid orders plus rejected rows."""
        return self.rows_valid + self.rows_rejected

    def __str__(self) -> str:
        return (
            f"{self.batch_name}: {self.rows_extracted} rows, {self.rows_rejected} rejected,"
            f" {self.rows_loaded} of {self.rows_valid} valid orders new"
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the run log."""
    return datetime.now(UTC).replace(tzinfo=None)


def stage_log_entries(
    warehouse: Warehouse, summaries: Sequence[BatchSummary]
) -> list[TableChange]:
    """Stage log entries for multiple batches in one write and return a ``TableChange`` per batch."""
    rows = [[getattr(summary, name) for name in RUN_LOG] for summary in summaries]
    entries_df = literal_table(warehouse.spark, RUN_LOG, rows).selectExpr(
        "*", "run_id AS entry"
    )
    folders = warehouse.write_split("run_log", entries_df, "entry")
    return [TableChange([folders[str(summary.run_id)]]) for summary in summaries]
