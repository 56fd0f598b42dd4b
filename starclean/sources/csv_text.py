"""Parse UTF-8 CSV with a header row into strings, preserving whitespace and record order.

Files may have a byte order mark and LF or CRLF line endings. Quoted fields may contain commas, line
breaks and doubled quotes; a backslash is not an escape character.

Spark's CSV reader cannot number records, supports only one null token and only reads from paths, so
files are parsed with column expressions. The same grammar is used both here, for file contents
stored in a table column, and in ``csv_files``, for files of any size on storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    transform,
    when,
)

from starclean.operators.columns import LINE_NO, quoted

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Null tokens commonly written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote is special only at the start of a field. Possessive quantifiers prevent backtracking, so
# matching takes linear time and constant stack space regardless of field length.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n])({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+\z'


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.rlike(
        rf"^(?:(?!{_UNCLOSED_QUOTE_PATTERN}){_FIELD_PATTERN}[,\r\n])*+{_UNCLOSED_QUOTE_PATTERN}"
    )


def find_records(text: Column) -> Column:
    """Extract the raw, non-empty records from text. An unclosed quote is treated as a literal."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    has_quotes = contains(record, lit('"'))
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header(content: Column) -> Column:
    """Return the column names as spelled in the file's header, or null if there is no header."""
    return split_fields(
        nullif(regexp_extract(_decode_content(content), _RECORD_PATTERN, 1), lit(""))
    )


def null_if_missing(field: Column) -> Column:
    """Convert empty fields and exact null tokens to null. Whitespace-padded tokens are kept."""
    return when(~field.isin(*MISSING_TOKENS), field)


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per non-empty record, with its ``fields``.

    The header has ``record_no`` 0. Other columns of ``files`` are repeated on every record.
    """
    records = find_records(_decode_content(col("content")))
    numbered = files.select("*", posexplode(records).alias("record_no", "fields")).drop(
        "content"
    )
    return numbered.withColumns(
        {"record_no": expr("bigint(record_no)"), "fields": split_fields(col("fields"))}
    )


def parse_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files into ``file_id``, ``record_no`` and string ``columns`` mapped by position."""
    return map_fields_to_columns(
        split_records(files.select("file_id", "content")), columns
    )


def map_fields_to_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop header rows from numbered records and map ``fields`` to ``columns`` by position."""
    column_exprs = (
        f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    )
    normalized = records.withColumn("fields", transform("fields", null_if_missing))
    return normalized.filter("record_no > 0").selectExpr(
        "file_id", "record_no", *column_exprs
    )


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Combine ``file_id`` and ``record_no`` into a ``line_no`` that orders records across files."""
    position = f"struct(file_id, record_no) AS {LINE_NO}"
    return records.selectExpr(position, "*").drop("file_id", "record_no")


def _decode_content(content: Column) -> Column:
    return regexp_replace(content.cast("string"), rf"\A{BYTE_ORDER_MARK}", "")


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    is_quoted = startswith(field, lit('"'))
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
