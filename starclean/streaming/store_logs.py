"""Streaming jobs for store point-of-sale logs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from starclean.functions.numbers import descending_sort_key
from starclean.operators.columns import LINE_NO, data_columns, string_schema
from starclean.operators.dedup import deduplicate_by_key
from starclean.sources import csv_files
from starclean.sources.csv_text import parse_csv_files
from starclean.sources.merge import Upsert
from starclean.sources.tables import STORE_LOGS
from starclean.sources.warehouse import TableChange, Warehouse
from starclean.streaming.arrivals import exactly_once_sink, collect_escaped_paths

log = logging.getLogger(__name__)

FIRST_SALES = "first_sales"
STAGED = "staged_store_logs"
REFUSED = "refused_files"

_FIELDS = data_columns(STORE_LOGS)
_STAGING_TABLES = {
    STAGED: {"file_id": "bigint", "record_no": "bigint", **string_schema(*_FIELDS)},
    REFUSED: {"file": "string", "absent_columns": "array<string>"},
}


def ingest_csv_files(files: DataFrame, location: str) -> DataStreamWriter:
    """Append records from incoming CSV files to a staging table, exactly once per file.

    ``files`` has either ``file_id`` and ``content`` columns, or a ``path`` column. Files given by
    path are parsed by header name; any with missing columns are recorded in ``refused_files``
    instead of being staged.
    """
    Warehouse(files.sparkSession, location).create_if_absent(_STAGING_TABLES)

    def stage_changes(
        warehouse: Warehouse, batch_df: DataFrame
    ) -> dict[str, TableChange]:
        if "content" in batch_df.columns:
            tables = {STAGED: parse_csv_files(batch_df, _FIELDS)}
        else:
            tables = _read_landed_files(
                warehouse.spark, collect_escaped_paths(batch_df)
            )
        return {
            name: TableChange([warehouse.write(name, df)])
            for name, df in tables.items()
        }

    return exactly_once_sink(files, location, "csv_ingest", stage_changes)


def read_staged_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the records staged so far by ``ingest_csv_files``."""
    return Warehouse(spark, location).read(STAGED)


def keep_first_sales(logs: DataFrame, location: str) -> DataStreamWriter:
    """Upsert the record with the lowest line number per sale ID into ``first_sales``.

    Records can arrive arbitrarily late, so IDs can never expire and a state store would be an
    unbounded second copy of the table. The target table serves as the state instead.
    """
    Warehouse(logs.sparkSession, location).create_if_absent({FIRST_SALES: STORE_LOGS})

    def stage_changes(
        warehouse: Warehouse, batch_df: DataFrame
    ) -> dict[str, TableChange]:
        upsert = Upsert(
            warehouse, FIRST_SALES, "sale_id", rank=descending_sort_key(LINE_NO)
        )
        return {FIRST_SALES: upsert.stage(deduplicate_by_key(batch_df, "sale_id"))}

    return exactly_once_sink(logs, location, FIRST_SALES, stage_changes)


def _read_landed_files(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    if not paths:
        return {}
    records_df = csv_files.number_records(csv_files.read_records(spark, paths))
    checked_df = records_df.withColumn(
        "absent_columns", csv_files.absent_columns(_FIELDS)
    )
    valid_df = checked_df.filter("record_no > 0 AND size(absent_columns) = 0")
    tables = {
        STAGED: valid_df.select(
            _file_id(), "record_no", *csv_files.extract_fields_by_name(_FIELDS)
        )
    }
    rejected_df = checked_df.filter("record_no = 0 AND size(absent_columns) > 0")
    for example in rejected_df.take(1):
        log.warning(
            "Refused files without the store log's columns, such as %s", example.file
        )
        tables[REFUSED] = rejected_df.select(*_STAGING_TABLES[REFUSED])
    return tables


def _file_id() -> Column:
    """Parse the ID from a name of the exact form ``store_0042.csv``, or use a negative name hash."""
    file_name = substring_index("file", "/", -1)
    parsed_id = regexp_substr(file_name, lit(r"(?<=^store_)\d{1,18}(?=\.csv\z)")).cast(
        "bigint"
    )
    return coalesce(parsed_id, xxhash64(file_name).bitwiseOR(-(2**63))).alias("file_id")
