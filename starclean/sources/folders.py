"""Read a folder into a DataFrame with one row per file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, when

from starclean.operators.lookup import lookup
from starclean.operators.numbering import with_row_number
from starclean.runtime import storage

log = logging.getLogger(__name__)


def case_insensitive_glob(extension: str) -> str:
    """Build a case-insensitive glob pattern for a file extension such as ``csv``."""
    return "*." + "".join(f"[{letter}{letter.upper()}]" for letter in extension)


def count_files(spark: SparkSession, location: str, extension: str) -> int:
    """Count the files with the extension. If any match, warn about other files being skipped."""
    storage.require_source(spark, location)
    file_names = (
        spark.read.format("binaryFile").load(location).select("_metadata.file_name")
    )
    is_match = lower("file_name").endswith(f".{extension}")
    aggs = (
        count_if(is_match),
        count_if(~is_match),
        F.min(when(~is_match, col("file_name"))),
    )
    [(matched_count, skipped_count, example)] = file_names.select(*aggs).collect()
    if matched_count and skipped_count:
        log.warning(
            "Passed over %d other file(s) at %s, such as %s",
            skipped_count,
            location,
            example,
        )
    return matched_count


def number_files(
    spark: SparkSession, location: str, extension: str, id_column: str
) -> DataFrame:
    """Assign each ``file`` with the extension an ID from 1 to n, in path order.

    Like all Spark file sources, this skips zero-byte files.
    """
    if not count_files(spark, location, extension):
        raise FileNotFoundError(f"No .{extension} files at {location}")
    paths = _list_files(spark, location, extension).select("path", "file")
    return with_row_number(paths, ["path"], id_column).drop("path")


def read_files(
    spark: SparkSession, location: str, extension: str, id_column: str
) -> DataFrame:
    """Read each file's ``file_name`` and full ``content``, with its ID from ``number_files``."""
    file_ids = number_files(spark, location, extension, id_column)
    files = lookup(
        _list_files(spark, location, extension), file_ids, ["file"], spread_by="file"
    )
    return files.select(id_column, "file_name", "content")


def _list_files(spark: SparkSession, location: str, extension: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        location, pathGlobFilter=case_insensitive_glob(extension)
    )
    return files.selectExpr("*", "_metadata.file_path AS file", "_metadata.file_name")
