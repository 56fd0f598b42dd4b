"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def require_source(spark: SparkSession, location: str) -> None:
    """Fail fast with a clear error if an input is missing."""
    if not exists(spark, location):
        raise FileNotFoundError(f"Source not found: {location}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"Another writer has already created {location}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(f"Could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on one the caller named and created in this run."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.delete(path, True)


def iter_data_files(spark: SparkSession, location: str) -> Iterator[str]:
    """Lazily yield the data files at or below ``location`` that Spark would read."""
    file_system, path = _resolve_hadoop_path(spark, location)
    root = file_system.makeQualified(path).toString()
    listing = file_system.listFiles(path, True)
    while listing.hasNext():
        status = listing.next()
        file_path = status.getPath().toString()
        if status.getLen() and not re.search("/[_.]", file_path.removeprefix(root)):
            yield file_path


def iter_row_group_sizes(spark: SparkSession, parquet_file: str) -> Iterator[int]:
    """Iterate over the row count of each row group in a Parquet file's footer."""
    return (
        row_group.getRowCount()
        for row_group in _read_parquet_footer(spark, parquet_file).getBlocks().toArray()
    )


def column_names(spark: SparkSession, parquet_file: str) -> list[str]:
    """Return the column names from a Parquet file's footer."""
    fields = (
        _read_parquet_footer(spark, parquet_file)
        .getFileMetaData()
        .getSchema()
        .getFields()
    )
    return [field.getName() for field in fields.toArray()]


def _read_parquet_footer(spark: SparkSession, parquet_file: str) -> JavaObject:
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, parquet_file)[1]
    )
