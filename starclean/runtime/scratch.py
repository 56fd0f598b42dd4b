"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starclean.runtime import storage
from starclean.runtime.session import settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups with a size check after every row bound memory, even for multi-megabyte values.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local mode falls back to a temporary directory, since executors on a cluster could not
    access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starclean-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/starclean-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Use for reused DataFrames and iterative plans."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame about as large as the job's input.

    On a cluster this writes Parquet, which is several times smaller than a checkpoint and supports
    column pruning. Local mode uses a checkpoint, since the encoding cost outweighs those savings.
    """
    return materialize(rows) if is_single_machine(rows.sparkSession) else store(rows)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and clean up its upstream shuffle files."""
    return _write_table(rows, new_scratch_path(rows.sparkSession, "scratch"))


def _write_table(rows: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    with settings(rows.sparkSession, _DROP_SHUFFLE_FILES):
        rows.write.options(**_TABLE_OPTIONS).parquet(folder, partitionBy=by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class ScratchWorkspace:
    """Context manager for temporary Parquet tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like the module-level ``store`` and track the table for cleanup."""
        folder = new_scratch_path(rows.sparkSession, "work")
        table = _write_table(rows, folder)
        self._folders[table] = folder
        return table

    def store_apart(
        self, rows: DataFrame, condition: str
    ) -> tuple[DataFrame, DataFrame]:
        """Write matching and remaining rows in one pass, as separately releasable partitions."""
        folder = new_scratch_path(rows.sparkSession, "work")
        table = _write_table(
            rows.selectExpr("*", f"IF({condition}, 0, 1) AS side"), folder, "side"
        )
        partition_paths = {
            table.filter(f"side = {n}").drop("side"): f"{folder}/side={n}"
            for n in (0, 1)
        }
        self._folders |= partition_paths
        return tuple(partition_paths)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables stored by this workspace. They must not be read afterwards."""
        for table in tables:
            storage.remove_owned_folder(table.sparkSession, self._folders.pop(table))
