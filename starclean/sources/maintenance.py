"""Warehouse maintenance that keeps reads fast as batches and micro-batches add folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from starclean.operators.columns import quoted
from starclean.operators.numbering import with_row_number
from starclean.runtime import storage
from starclean.runtime.parallel import run_concurrently
from starclean.sources.merge import TARGET_ROWS_PER_FOLDER
from starclean.sources.warehouse import TableChange, Warehouse


def compact(
    warehouse: Warehouse,
    full_folder_rows: int = TARGET_ROWS_PER_FOLDER,
    keys: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Compact each table's small folders and return the number of folders merged per table.

    The output is range-partitioned and sorted by the table's first column, or the one in ``keys``,
    so later batches can still skip most files and an update still rewrites one bounded folder.
    The data is unchanged, and all tables are committed atomically.
    """

    def compact_table(table: str, folders: Sequence[str]) -> TableChange:
        row_counts = warehouse.folder_rows(folders)
        small_folders = [
            folder for folder in folders if row_counts[folder] < full_folder_rows
        ]
        if len(small_folders) < 2:
            return TableChange()
        # Use the file schema to preserve columns that are not in the declared schema.
        df = warehouse.spark.read.parquet(*map(warehouse.path, small_folders))
        key = (keys or {}).get(table, next(iter(warehouse.schema(table))))
        partitioned = _assign_key_range_folders(df, quoted(key), full_folder_rows)
        return TableChange(
            list(warehouse.write_split(table, partitioned, "_folder").values()),
            small_folders,
        )

    folders_by_table = {
        table: warehouse.folders(table) for table in warehouse.table_names()
    }
    changes = run_concurrently(warehouse.spark, compact_table, folders_by_table)
    merged_counts = {
        table: len(change.dropped)
        for table, change in changes.items()
        if change.dropped
    }
    if merged_counts:
        warehouse.commit(changes=changes)
    return merged_counts


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List the paths of folders that were replaced, or written by a job that never committed.

    Nothing is deleted. The folders are safe to delete when no job is writing and no reader is
    using an older snapshot.
    """
    unreferenced = []
    for table in warehouse.table_names():
        referenced = set(warehouse.folders(table))
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        for write_dir in _list_subfolders(warehouse, table):
            candidates = (
                _list_subfolders(warehouse, write_dir)
                if write_dir in referenced_parents
                else [write_dir]
            )
            unreferenced += [
                warehouse.path(candidate)
                for candidate in candidates
                if candidate not in referenced
            ]
    return unreferenced


def _assign_key_range_folders(
    df: DataFrame, key: str, rows_per_folder: int
) -> DataFrame:
    """Assign a ``_folder`` per ``rows_per_folder`` rows in key order, breaking ties by position."""
    position = struct(xxhash64("_metadata.file_path"), "_metadata.row_index")
    numbered = with_row_number(
        df.withColumn("_place", position), [key, "_place"], "_row"
    )
    with_folder = numbered.withColumn(
        "_folder", expr(f"(_row - 1) DIV {rows_per_folder}")
    )
    return with_folder.drop("_place", "_row").sortWithinPartitions("_folder", key)


def _list_subfolders(warehouse: Warehouse, folder: str) -> list[str]:
    names = storage.list_names(warehouse.spark, warehouse.path(folder))
    return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]
