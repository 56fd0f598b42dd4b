"""Read sheets from XLSX workbooks in parallel, parsing each workbook in the task that reads it."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starclean.operators.columns import to_ddl, string_schema
from starclean.runtime.scratch import materialize_large
from starclean.sources import xlsx
from starclean.sources.folders import read_files

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

log = logging.getLogger(__name__)

# Each parsed row is a sheet header, a data row, or an error record for an unreadable file.
_POSITION_SCHEMA = {"workbook_id": "bigint", "sheet_name": "string", "row_no": "bigint"}
_HEADER_SCHEMA = {"header": "array<string>"}
_FAILURE_SCHEMA = string_schema("file_name", "error")
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SheetScan:
    """Sheet headers, data rows and read errors from a single pass over the workbooks."""

    unpacked: DataFrame

    def rows(self) -> DataFrame:
        """Return the non-empty data rows with their workbook ID, sheet name and row number."""
        return self.unpacked.where("row_no > 1").drop(*_HEADER_SCHEMA, *_FAILURE_SCHEMA)

    def sheets(self) -> DataFrame:
        """Return each matching sheet with its ``header``, including sheets with no data rows."""
        return self.unpacked.where("row_no = 1").select(
            "workbook_id", "sheet_name", "header"
        )

    def unreadable(self) -> DataFrame:
        """Return each unreadable file with its ``error``. These files produce no sheets or rows."""
        return self.unpacked.where("error IS NOT NULL").select(
            "workbook_id", *_FAILURE_SCHEMA
        )


def read_workbook_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder of workbooks, or a single workbook, assigning IDs in file name order."""
    return read_files(spark, location, "xlsx", "workbook_id")


def scan_sheets(
    workbooks: DataFrame,
    sheet_pattern: str,
    columns: Sequence[str],
    date_columns: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
) -> SheetScan:
    """Read ``columns`` as strings from sheets whose name fully matches the ``sheet_pattern`` regex.

    Columns are matched by exact header name. Empty cells are null, as are missing columns with no
    entry in ``defaults``. Numeric cells in ``date_columns`` are treated as Excel serial dates and
    formatted as ``yyyy-MM-dd HH:mm:ss``. Unreadable files are logged and skipped.
    """
    schema = StructType.fromDDL(
        to_ddl(
            {
                **_POSITION_SCHEMA,
                **_HEADER_SCHEMA,
                **string_schema(*columns),
                **_FAILURE_SCHEMA,
            }
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_workbook_rows(workbook_id: int, content: bytes) -> Iterator[tuple]:
        for sheet, header, rows in xlsx.sheets(content, sheet_pattern, date_columns):
            yield workbook_id, sheet, 1, header, *[None] * len(columns), None, None
            fill_values = {
                name: text
                for name, text in (defaults or {}).items()
                if name not in header
            }
            for row_no, values in rows:
                cells = map((fill_values | values).get, columns)
                yield workbook_id, sheet, row_no, None, *cells, None, None

    def to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    def parse_workbook(
        workbook_id: int, file_name: str, content: bytes
    ) -> list[pa.RecordBatch]:
        """Buffer all rows as compact Arrow batches so a corrupt file emits no partial output."""
        try:
            return list(
                map(
                    to_record_batch,
                    batched(iter_workbook_rows(workbook_id, content), _ROWS_PER_BATCH),
                )
            )
        except xlsx.DAMAGE as error:
            nulls = [None] * (len(arrow_schema) - 3)
            return [to_record_batch([(workbook_id, *nulls, file_name, repr(error))])]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from parse_workbook(
                    *(column[index].as_py() for column in batch.columns)
                )

    files = workbooks.select("workbook_id", "file_name", "content")
    scan = SheetScan(materialize_large(files.mapInArrow(parse_partition, schema)))
    [(failure_count, example_file)] = (
        scan.unreadable().selectExpr("count(*)", "min(file_name)").collect()
    )
    if failure_count:
        log.warning(
            "Skipped %d unreadable workbook(s), such as %s", failure_count, example_file
        )
    return scan
