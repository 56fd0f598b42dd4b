"""Upsert by key into warehouse tables, since Parquet tables do not support SQL ``MERGE``.

Updates may arrive in numbered steps that are committed sequentially. To avoid rewriting the table
at every step, each row gets a validity interval, from the step that inserts it to the step that
replaces it. It is written once, alongside the other rows with the same interval. Committing a step
then only adds and drops folders.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lead, least, lit

from starclean.operators.columns import conform_to_schema, to_struct
from starclean.operators.lookup import (
    lookup,
    lookup_all,
    prune_by_batch_keys,
    filter_by_keys,
)
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize, materialize_large
from starclean.sources.warehouse import TableChange, Warehouse, extract_folder

# Row count of a full folder, which bounds how much is rewritten to update a single row.
TARGET_ROWS_PER_FOLDER = 250_000


class _FolderLifetime(NamedTuple):
    """A folder and the steps that add it (None if already committed) and drop it (None if kept)."""

    folder: str
    since: int | None
    until: int | None


@dataclass(frozen=True)
class Upsert:
    """Inserts rows with a new ``key`` and replaces existing rows when the new ``rank`` is higher.

    Null is a valid key, but ranks must not be null. The merge is idempotent. ``keep_lowest``
    columns take the minimum of the existing and new values. Rows are written in key ranges of at
    most ``folder_rows`` rows, and only folders containing a replaced row are rewritten.
    """

    warehouse: Warehouse
    table: str
    key: str
    rank: Column
    keep_lowest: Sequence[str] = ()
    folder_rows: int = TARGET_ROWS_PER_FOLDER

    def stage(self, updates: DataFrame) -> TableChange:
        """Stage ``updates``, which must have one row per key, and return the change to commit."""
        merge_columns = {
            "_rank": self.rank,
            "_since": lit(0),
            "_until": lit(None).cast("int"),
        }
        return self._stage(updates.withColumns(merge_columns)).get(0, TableChange())

    def stage_steps(self, updates: DataFrame, step: str) -> dict[int, TableChange]:
        """Stage updates with one row per key and ``step``, and return the changes in step order."""
        key_window = Window.partitionBy(self.key).orderBy("_since")
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        running_mins = {name: F.min(name).over(key_window) for name in self.keep_lowest}
        ranked = updates.withColumns({"_rank": self.rank, "_since": col(step)})
        versions = (
            ranked.withColumn("_to_beat", F.max("_rank").over(preceding))
            .filter("_to_beat IS NULL OR _rank > _to_beat")
            .withColumns({"_until": lead("_since").over(key_window), **running_mins})
        )
        return self._stage(versions.drop("_to_beat"))

    def _stage(self, updates: DataFrame) -> dict[int, TableChange]:
        has_rows = bool(self.warehouse.folders(self.table))
        changes = defaultdict(lambda: TableChange([], []))
        for lifetime in self._contest(updates) if has_rows else self._write(updates):
            if lifetime.since is not None:
                changes[lifetime.since].added.append(lifetime.folder)
            if lifetime.until is not None:
                changes[lifetime.until].dropped.append(lifetime.folder)
        return dict(sorted(changes.items()))

    def _contest(self, updates: DataFrame) -> list[_FolderLifetime]:
        """Write the updates with a new key or a higher rank, and rewrite the affected folders."""
        updates = materialize_large(self._keyed(updates))
        existing = prune_by_batch_keys(
            self.warehouse.read(self.table), updates, self.key
        ).select(
            to_struct([self.key]).alias("_key"),
            self.rank.alias("_to_beat"),
            to_struct(self.keep_lowest).alias("_kept"),
            "_metadata.file_path",
        )
        matched = filter_by_keys(existing, updates.select("_key"))
        matched = materialize(
            matched.withColumn("_folder", extract_folder("file_path")).drop("file_path")
        )
        accepted = (
            lookup(updates, matched, ["_key"], spread_by="_since")
            .filter("_to_beat IS NULL OR _rank > _to_beat")
            .withColumns(
                {name: least(name, f"_kept.{name}") for name in self.keep_lowest}
            )
        )
        added, rewritten = together(
            self.warehouse.spark,
            lambda: self._write(accepted),
            lambda: self._make_room(accepted),
        )
        return added + rewritten

    def _make_room(self, accepted: DataFrame) -> list[_FolderLifetime]:
        """Rewrite folders containing replaced rows, split by the step that replaces each row."""
        replacements = accepted.filter("_folder IS NOT NULL").groupBy("_folder", "_key")
        replaced_keys = materialize(replacements.agg(F.min("_since").alias("_until")))
        drop_steps = materialize(
            replaced_keys.groupBy("_folder").agg(F.min("_until").alias("_since"))
        )
        dropped = [
            _FolderLifetime(folder, None, step) for folder, step in drop_steps.collect()
        ]
        if not dropped:
            return []
        folders = [lifetime.folder for lifetime in dropped]
        schema = self.warehouse.schema(self.table)
        df = self.warehouse.read_folders(folders, schema)
        df = self._keyed(
            df.withColumn("_folder", extract_folder("_metadata.file_path"))
        )
        step_lookups = {
            ("_folder",): drop_steps,
            ("_key",): replaced_keys.drop("_folder"),
        }
        retained = lookup_all(df, step_lookups, spread_by="_key").filter(
            "NOT _until <=> _since"
        )
        return dropped + self._write(retained)

    def _write(self, df: DataFrame) -> list[_FolderLifetime]:
        # IDs are consecutive within a partition, which holds a contiguous key range after sorting.
        chunk_id = expr(f"monotonically_increasing_id() DIV {self.folder_rows}")
        ordered = df.orderBy("_since", "_until", self.key)
        with_span = ordered.withColumn(
            "_span", concat_ws("_", chunk_id, "_since", "_until")
        )
        schema = {**self.warehouse.schema(self.table), "_span": "string"}
        conformed = conform_to_schema(with_span, schema).sortWithinPartitions(
            "_span", self.key
        )
        lifetimes = []
        for name, folder in self.warehouse.write_split(
            self.table, conformed, "_span"
        ).items():
            _, since, *until = map(int, name.split("_"))
            lifetimes.append(
                _FolderLifetime(folder, since, until[0] if until else None)
            )
        return lifetimes

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a null-safe join key, ``_key``, by wrapping the key column in a struct."""
        return df.withColumn("_key", to_struct([self.key]))
