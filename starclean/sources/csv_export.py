"""Spreadsheet-compatible CSV exports, written in parallel without altering values.

The CSV files under an export's location hold exactly its current rows, so readers only need that
path. Files are staged in the sibling ``<location>.history`` directory and moved into place once
complete. Replaced exports are archived in that same directory; nothing is ever deleted.
"""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif

from starclean.operators.columns import LINE_NO, Schema
from starclean.operators.lookup import lookup
from starclean.runtime import storage
from starclean.sources.csv_files import get_file_headers, read_records
from starclean.sources.csv_text import BYTE_ORDER_MARK

# Excel's worksheet row limit, minus the header row.
MAX_ROWS_PER_FILE = 1_048_575

_CURRENT = "current"
_INCREMENT_PATTERN = re.compile(r"up-to-(\d+)")
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, location: str, byte_order_mark: bool = True) -> str:
    """Overwrite the export at ``location`` as UTF-8 CSV with headers; return its stable directory.

    Without the byte order mark, Excel reads Thai text in the machine's legacy encoding.
    """
    spark = df.sparkSession
    current_dir = f"{location.rstrip('/')}/{_CURRENT}"
    staging_dir = _write_staging_export(df, location, byte_order_mark)
    if storage.exists(spark, current_dir):
        storage.move(spark, current_dir, _history_path(location, "replaced"))
    storage.move(spark, staging_dir, current_dir)
    return current_dir


def append_to_export(
    df: DataFrame, key_column: str, max_key: int, location: str
) -> None:
    """Incrementally export an append-only table whose sequential ``key_column`` ends at ``max_key``.

    Only new rows are written, to a new directory whose name records the high-water mark.
    The first call writes a header even if there are no rows.
    """
    names = storage.list_names(df.sparkSession, location)
    high_water_mark = max(
        (int(match[1]) for match in map(_INCREMENT_PATTERN.fullmatch, names) if match),
        default=-1,
    )
    if high_water_mark > max_key:
        raise FileExistsError(f"{location} holds the export of another, longer table")
    if high_water_mark < max_key:
        increment_df = df.filter(
            col(key_column) > high_water_mark
        ).sortWithinPartitions(key_column)
        staging_dir = _write_staging_export(
            increment_df, location, byte_order_mark=False
        )
        storage.move(
            df.sparkSession, staging_dir, f"{location.rstrip('/')}/up-to-{max_key:012d}"
        )


def read_export(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read all CSV files under ``location``. Empty fields become null; text like ``nan`` is kept."""
    if not storage.list_names(spark, location):
        raise FileNotFoundError(f"No export at {location}")
    records_df = read_records(spark, f"{location.rstrip('/')}/*", stored=False)
    data_df = lookup(records_df, get_file_headers(records_df), ["file"]).filter(
        f"{LINE_NO} > header_position"
    )
    columns = (
        nullif(get("fields", index), lit("")).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(schema.items())
    )
    return data_df.select(*columns)


def _write_staging_export(df: DataFrame, location: str, byte_order_mark: bool) -> str:
    staging_dir = _history_path(location, "draft")
    if byte_order_mark:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    df.write.options(**_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        staging_dir,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return staging_dir


def _history_path(location: str, state: str) -> str:
    name = f"{state}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{location.rstrip('/')}.history/{name}"
