"""Test helpers for building small DataFrames and files and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from starclean.operators.columns import literal_table
from starclean.runtime import scratch
from starclean.runtime.session import settings
from starclean.sources.tables import RAW_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def paths_of_large_tables(spark):
    """Simulate large tables on a cluster: disable auto-broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.object(
        scratch, "is_single_machine", return_value=False
    ):
        yield


def table(spark, rows, **schema):
    """Create a DataFrame with three partitions from the given rows."""
    return literal_table(spark, schema, rows).repartition(3)


def evaluate_column_function(spark, function, values):
    """Apply a column function to each string value and collect the results."""
    df = literal_table(spark, {"value": "string"}, [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


def rows_of(df):
    """Collect all rows as tuples, sorted by their non-float values."""
    return sort_rows(df.collect())


def sort_rows(rows):
    normalized = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(
        normalized, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def write_rows(path, schema, rows):
    """Write dictionaries to a single Parquet file. Missing keys become nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(folder, **tables):
    """Write all raw tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        write_rows(Path(folder) / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_multi_file_tables(folder, **tables):
    """Like ``write_tables``, but distribute each table's rows round-robin across three files."""
    for name, schema in RAW_SCHEMAS.items():
        for part in range(3):
            path = Path(folder) / f"{name}.parquet" / f"{part}.parquet"
            write_rows(path, schema, tables.get(name, [])[part::3])
    return str(folder)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with each raw table registered as a view."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(columns, rows, data_dir, query):
    """Assert that columns and rows match the DuckDB result, up to row order and float rounding."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        assert list(columns) == relation.columns
        expected = sort_rows(relation.fetchall())
    actual = sort_rows(rows)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_frame_matches_sql(df, data_dir, query):
    assert_matches_sql(df.columns, df.collect(), data_dir, query)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def get_explain_output(df, mode="simple"):
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def sheet_xml(rows):
    """Serialize rows to worksheet XML with inline strings and numeric cells, omitting None."""
    xml = []
    for row_no, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_no}">')
        for column_index, value in enumerate(row):
            address = f"{chr(ord('A') + column_index)}{row_no}"
            if isinstance(value, str):
                xml.append(
                    f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                xml.append(f'<c r="{address}"><v>{value}</v></c>')
        xml.append("</row>")
    return "".join(xml)


def workbook(sheets, shared_strings_xml=""):
    """Build XLSX bytes from sheet XML keyed by name. Worksheet files are numbered in reverse."""
    relationships = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    sheet_entries = ""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, xml) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            relationships += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{sheet_path}"/>'
            sheet_entries += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
            )
            worksheet_xml = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
            archive.writestr(f"xl/{sheet_path}", worksheet_xml)
        archive.writestr(
            "xl/strings.xml", f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
    return buffer.getvalue()
