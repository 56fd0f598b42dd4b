"""Streaming sources for landing folders, and sinks for exactly-once writes to a warehouse."""

import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from starclean.operators.columns import Schema, to_ddl
from starclean.runtime import storage
from starclean.sources.csv_files import CSV
from starclean.sources.folders import case_insensitive_glob
from starclean.sources.warehouse import TableChange, Warehouse

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_parquet(
    spark: SparkSession,
    location: str,
    schema: Schema,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in a landing folder, or from a single file."""
    storage.require_source(spark, location)
    if storage.is_file(spark, location):
        # Spark can only stream from folders and globs, so convert the file path to a glob.
        location = re.sub(r"(.)\Z", r"[\1]", location)
    return (
        _stream_reader(spark, files_per_trigger)
        .schema(to_ddl(schema))
        .parquet(location)
    )


def watch_csv_files(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each CSV file in a landing folder without reading its content."""
    storage.require_source(spark, folder)
    reader = (
        _stream_reader(spark, files_per_trigger)
        .format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
    )
    return (
        reader.option("pathGlobFilter", case_insensitive_glob(CSV))
        .load(folder)
        .select("path")
    )


class BatchFeed(NamedTuple):
    """A stream that never splits a source batch, plus a function to read a micro-batch's rows."""

    arrivals: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def watch_batches(spark: SparkSession, location: str, schema: Schema) -> BatchFeed:
    """Stream batches whose Parquet files arrive atomically. Each trigger reads all new files."""
    return BatchFeed(watch_parquet(spark, location, schema), lambda df: df)


def watch_marked_batches(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    batches_per_trigger: int | None = None,
) -> BatchFeed:
    """Stream one batch per subfolder, reading each only after a marker file signals completion.

    A marker is a ``.ready`` file in ``folder`` that contains the name of the subfolder.
    """
    storage.require_source(spark, folder)

    def read_marked_batches(markers: DataFrame) -> DataFrame:
        locations = collect_escaped_paths(markers, within=f"{folder.rstrip('/')}/")
        return spark.read.schema(to_ddl(schema)).parquet(*locations)

    return BatchFeed(
        _stream_reader(spark, batches_per_trigger).text(f"{folder}/*.ready"),
        read_marked_batches,
    )


def collect_escaped_paths(batch_df: DataFrame, within: str = "") -> list[str]:
    """Collect the distinct paths from a single-column micro-batch, escaping glob characters."""
    names = sorted({name.strip() for (name,) in batch_df.collect()} - {""})
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", within + name) for name in names]


def checkpoint_location(location: str, job: str) -> str:
    """Return a job's checkpoint path, nested under its output location so the two stay together."""
    return f"{location.rstrip('/')}/_checkpoints/{job}"


def foreach_batch_sink(
    stream_df: DataFrame,
    location: str,
    job: str,
    process_batch: Callable[[Warehouse, DataFrame, int], None],
) -> DataStreamWriter:
    """Build a sink that calls ``process_batch`` with the warehouse, micro-batch and batch ID.

    After a restart, Spark may replay the last micro-batch with the same batch ID.
    """
    warehouse = Warehouse(stream_df.sparkSession, location)

    def refresh_and_process(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.catch_up()
        process_batch(warehouse, batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_location(location, job)
    )
    return writer.foreachBatch(refresh_and_process)


def exactly_once_sink(
    stream_df: DataFrame,
    location: str,
    job: str,
    stage_changes: Callable[[Warehouse, DataFrame], Mapping[str, TableChange]],
) -> DataStreamWriter:
    """Build a sink that commits the changes written by ``stage_changes`` once per micro-batch.

    The batch ID is recorded in the same commit, so replays can be detected and skipped.
    """

    def commit_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.progress(job) != batch_id:
            warehouse.commit(
                changes=stage_changes(warehouse, batch_df), progress={job: batch_id}
            )

    return foreach_batch_sink(stream_df, location, job, commit_batch)


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process available data and return, or keep running at an ``interval`` like ``1 minute``."""
    trigger: Mapping[str, Any] = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _stream_reader(
    spark: SparkSession, files_per_trigger: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )
