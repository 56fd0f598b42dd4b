"""A set of Parquet tables with atomic multi-table commits.

A star schema's facts and dimensions must be consistent, but Spark writes one folder at a time. Jobs
therefore stage new folders, which are invisible to readers, and then commit by adding a small
versioned manifest that lists every table's current folders. A job that stops at any point has
changed either all of its tables or none. Files are never overwritten or deleted.
"""

import json
import re
import threading
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from starclean.operators.columns import Schema, conform_to_schema, to_ddl, literal_table
from starclean.runtime import storage
from starclean.runtime.parallel import run_concurrently

_COMMIT_FILE_PATTERN = re.compile(r"(\d{10})\.json")

# Folder paths are relative to the warehouse root: <table>/<write> or <table>/<write>/part=<name>.
_PARTITION_COLUMN = "part"
_FOLDER_PATTERN = rf"/([^/]+/[0-9a-f]{{32}}(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+\z"

# Temporary views are session-scoped, so only one statement at a time may use their names.
_VIEW_NAME_LOCK = threading.Lock()


class WrongWarehouse(ValueError):
    """Raised when the tables at a location do not match what the job expects."""


class TableChange(NamedTuple):
    """The staged folders that a commit adds to a table and the existing folders that it drops."""

    added: Sequence[str] = ()
    dropped: Sequence[str] = ()

    def growth(self, row_counts: Mapping[str, int]) -> int:
        """Return the net change in the table's row count, given the row count of each folder."""
        return sum(row_counts[f] for f in self.added) - sum(
            row_counts[f] for f in self.dropped
        )


def extract_folder(file_path: Column | str) -> Column:
    """Extract the warehouse-relative folder from a data file path."""
    return regexp_extract(file_path, _FOLDER_PATTERN, 1)


class Warehouse:
    """A snapshot of the tables at a location, as of the last open, ``catch_up`` or ``commit``.

    Only one writer at a time is supported; a commit based on a stale snapshot is rejected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        names = storage.list_names(spark, self.path("_commits"))
        self.version = max(
            (int(m[1]) for m in map(_COMMIT_FILE_PATTERN.fullmatch, names) if m),
            default=0,
        )
        self._state = {"schemas": {}, "folders": {}, "progress": {}}
        if self.version:
            self._state = json.loads(
                storage.read_text(spark, self._commit_file(self.version))
            )

    def catch_up(self) -> None:
        """Refresh the snapshot to the latest commit without listing earlier commits again."""
        while storage.exists(
            self.spark, next_commit := self._commit_file(self.version + 1)
        ):
            self._state = json.loads(storage.read_text(self.spark, next_commit))
            self.version += 1

    def table_names(self) -> list[str]:
        """Return the names of all tables, including empty ones."""
        return list(self._state["schemas"])

    def schema(self, table: str) -> Schema:
        """Return a table's declared schema."""
        if table not in self._state["schemas"]:
            raise LookupError(f"No table {table} in the warehouse at {self.location}")
        return self._state["schemas"][table]

    def folders(self, table: str) -> list[str]:
        """Return a table's committed data folders."""
        return list(self._state["folders"].get(table, []))

    def path(self, folder: str) -> str:
        """Return a folder's full path, usable by any Parquet reader."""
        return f"{self.location}/{folder}"

    def progress(self, job: str) -> Any:
        """Return the last committed checkpoint for resuming a job, or None if there is none."""
        return self._state["progress"].get(job)

    def is_empty(self, table: str) -> bool:
        """Return whether a table is missing or has no rows."""
        return not self.folders(table) or self.read(table).isEmpty()

    def read(self, table: str) -> DataFrame:
        """Read a table's committed rows."""
        return self.read_folders(self.folders(table), self.schema(table))

    def read_folders(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        """Read the given folders, whether or not they are committed."""
        if not folders:
            return literal_table(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*map(self.path, folders))

    def folder_rows(self, folders: Sequence[str]) -> Counter[str]:
        """Count the rows in each folder without reading any data columns."""
        if not folders:
            return Counter()
        by_file = self.read_folders(folders, {"_nothing": "int"}).groupBy(
            "_metadata.file_path"
        )
        return Counter(
            dict(
                by_file.count()
                .groupBy(extract_folder("file_path"))
                .sum("count")
                .collect()
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, read from the same snapshot."""
        return {table: self.read(table) for table in self.table_names()}

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the tables registered as temporary views for this statement only."""
        catalog = self.spark.catalog
        with _VIEW_NAME_LOCK, ExitStack() as cleanup:
            for table, df in self.tables().items():
                if catalog.tableExists(table) and catalog.getTable(table).isTemporary:
                    cleanup.callback(self.spark.table(table).createTempView, table)
                df.createOrReplaceTempView(table)
                cleanup.callback(catalog.dropTempView, table)
            return self.spark.sql(statement)

    def write(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted folder of the table and return that folder."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(self.path(folder))
        return folder

    def write_split(
        self, table: str, df: DataFrame, partition_by: str
    ) -> dict[str, str]:
        """Like ``write``, with one folder per ``partition_by`` value. Values must be path-safe."""
        parent = f"{table}/{uuid.uuid4().hex}"
        df.withColumnRenamed(partition_by, _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self.path(parent))
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{parent}/{name}"
            for name in storage.list_names(self.spark, self.path(parent))
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def stage_replacement(self, table: str, df: DataFrame) -> TableChange:
        """Stage ``df`` and return the change that replaces the table's entire contents with it."""
        return TableChange([self.write(table, df)], self.folders(table))

    def commit(
        self,
        *,
        changes: Mapping[str, TableChange] | None = None,
        schemas: Mapping[str, Schema] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically apply folder changes, register table schemas and record job progress."""
        folders = dict(self._state["folders"])
        for table, (added, dropped) in (changes or {}).items():
            retained = [
                folder for folder in self.folders(table) if folder not in dropped
            ]
            folders[table] = [*retained, *added]
        state = {
            "schemas": {**self._state["schemas"], **(schemas or {})},
            "folders": folders,
            "progress": {**self._state["progress"], **(progress or {})},
        }
        storage.create_text_atomically(
            self.spark, self._commit_file(self.version + 1), json.dumps(state)
        )
        self.version, self._state = self.version + 1, state

    def create_if_absent(self, schemas: Mapping[str, Schema]) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        self._require_same_columns(schemas)
        missing = {
            name: schemas[name] for name in schemas if name not in self.table_names()
        }
        if missing:
            self.commit(schemas=missing)
        return list(missing)

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` to an existing table and return the number of rows added."""
        folder = self.write(table, conform_to_schema(df, self.schema(table)))
        row_count = self.read_folders([folder], self.schema(table)).count()
        if row_count:
            self.commit(changes={table: TableChange([folder])})
        return row_count

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the given tables in a single atomic commit."""
        schemas = {name: dict(df.dtypes) for name, df in tables.items()}
        self._require_same_columns(schemas)
        self.commit(
            changes=run_concurrently(self.spark, self.stage_replacement, tables),
            schemas=schemas,
        )

    def _require_same_columns(self, schemas: Mapping[str, Schema]) -> None:
        """Compare columns to detect a wrong location, as every star schema has a ``fact_sales``."""
        for table in self.table_names():
            if table in schemas and list(schemas[table]) != list(self.schema(table)):
                raise WrongWarehouse(
                    f"{table} at {self.location} was made by another kind of job"
                )

    def _commit_file(self, version: int) -> str:
        return self.path(f"_commits/{version:010d}.json")
