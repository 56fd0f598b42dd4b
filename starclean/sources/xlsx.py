"""Parse cell values from a single XLSX file (ECMA-376). Called once per file by ``workbooks``."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import chain
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

# Exceptions that reading a truncated, corrupt, encrypted or non-XLSX file can raise.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# Spreadsheets store timestamps as the number of days since this epoch.
SERIAL_EPOCH = datetime(1899, 12, 30)
SECONDS_PER_DAY = 86_400

# Column number -> (cell text, whether the cell is numeric).
_Cells = dict[int, tuple[str, bool]]
# (row number, text of the non-empty cells keyed by column name).
_NamedRow = tuple[int, dict[str, str]]


def sheets(
    content: bytes, sheet_pattern: str, date_columns: Collection[str]
) -> Iterator[tuple[str, list[str], Iterator[_NamedRow]]]:
    """Yield the name, header and data rows of each matching sheet.

    Row 1 is the header. If a column name is duplicated, the first occurrence is used.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_parts, shared = _read_workbook_index(archive)
        for sheet, part in sheet_parts.items():
            if not re.fullmatch(sheet_pattern, sheet):
                continue
            rows = _rows(archive, part, shared)
            row_no, header = next(rows, (1, {}))
            if row_no != 1:
                rows, header = chain([(row_no, header)], rows), {}
            column_numbers: dict[str, int] = {}
            for column_no, (name, _) in sorted(header.items()):
                column_numbers.setdefault(name, column_no)
            yield sheet, list(column_numbers), _iter_named_rows(
                rows, column_numbers, date_columns
            )


def _iter_named_rows(
    rows: Iterator[tuple[int, _Cells]],
    column_numbers: Mapping[str, int],
    date_columns: Collection[str],
) -> Iterator[_NamedRow]:
    for row_no, cells in rows:
        values = {}
        for name, column_no in column_numbers.items():
            if column_no in cells:
                text, is_numeric = cells[column_no]
                is_serial_date = is_numeric and name in date_columns
                values[name] = _format_date_serial(text) if is_serial_date else text
        yield row_no, values


def _read_workbook_index(archive: zipfile.ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive members, and the shared strings table."""
    members, shared = {}, []
    for relationship in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared = [
                _extract_text(item)
                for item in fromstring(archive.read(member)).iterfind("{*}si")
            ]
    sheet_parts = {}
    for sheet in fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        sheet_parts[attributes["name"]] = members[attributes["id"]]
    return sheet_parts, shared


def _rows(
    archive: zipfile.ZipFile, part: str, shared: list[str]
) -> Iterator[tuple[int, _Cells]]:
    """Yield the non-empty rows. A row or cell with no ``r`` reference takes the next position."""
    row_no = 0
    for _, row in iterparse(archive.open(part)):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = {}, 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column_no = _column_number(letters) if letters else column_no + 1
            kind = cell.get("t", "n")
            if text := _value(cell, kind, shared):
                cells[column_no] = text, kind == "n"
        row.clear()
        if cells:
            yield row_no, cells


def _value(cell: Element, kind: str, shared: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            if kind == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return shared[int(child.text)] if kind == "s" else child.text
    return None


def _extract_text(element: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic annotations."""
    return "".join(
        _extract_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_date_serial(serial: str) -> str:
    """Format a serial date to the nearest second. Return invalid or out-of-range values as is."""
    try:
        seconds = (Decimal(serial) * SECONDS_PER_DAY).quantize(1, ROUND_HALF_UP)
        return (SERIAL_EPOCH + timedelta(seconds=int(seconds))).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial
