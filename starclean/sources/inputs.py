"""Read a job's raw input from a Parquet table or CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from starclean.operators.columns import LINE_NO, Schema, data_columns
from starclean.operators.lookup import lookup
from starclean.runtime import storage
from starclean.sources import csv_files
from starclean.sources.csv_text import parse_csv_files
from starclean.sources.folders import count_files
from starclean.sources.tables import (
    FEED_SCHEMAS,
    read_for_parsing,
    read_parquet,
    require_columns,
    repartition_if_few_row_groups,
)


def read_input(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read the schema's columns from ``location``, with each row's position in ``line_no``.

    If there are ``.csv`` files, they are read as strings in file name order. Each header must
    contain the columns, in any order and case. Otherwise the location is read as a Parquet table;
    if it has no ``line_no``, one is derived from the file path and row index.
    """
    if not count_files(spark, location, csv_files.CSV):
        return repartition_if_few_row_groups(
            _read_validated_parquet(spark, location, schema), location
        )
    columns = data_columns(schema)
    records = csv_files.read_records(spark, location)
    headers = csv_files.get_file_headers(records)
    for invalid in headers.filter(size(csv_files.absent_columns(columns)) > 0).take(1):
        require_columns(invalid.file, invalid.header, columns)
    if headers.isEmpty():
        require_columns(location, [], columns)
    data_rows = lookup(records, headers, ["file"]).filter(
        f"{LINE_NO} > header_position"
    )
    return data_rows.select(LINE_NO, *csv_files.extract_fields_by_name(columns))


def read_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the CSV files exported by one source system: ``shop``, ``store`` or ``web``."""
    return read_for_parsing(spark, data_dir, "csv_exports").filter(col("feed") == feed)


def read_feed_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's records as string columns, with ``file_id`` and ``record_no``."""
    return parse_csv_files(
        read_feed_files(spark, data_dir, feed), data_columns(FEED_SCHEMAS[feed])
    )


def _read_validated_parquet(
    spark: SparkSession, location: str, schema: Schema
) -> DataFrame:
    """Read Parquet and fail on missing files or columns, which an explicit schema would mask."""
    df = read_parquet(spark, location, schema)
    if not any(storage.iter_data_files(spark, location)):
        raise FileNotFoundError(f"No CSV or Parquet files at {location}")
    file_columns = [name.lower() for name in spark.read.parquet(location).columns]
    require_columns(location, file_columns, data_columns(schema))
    if LINE_NO in file_columns:
        return df
    return df.withColumn(LINE_NO, struct("_metadata.file_path", "_metadata.row_index"))
