"""Schema inference for CSV files, using every value to determine which columns are numeric.

Columns are matched by name against each file's header, so column order may differ between files.
Unlike Spark's ``inferSchema``, this recognizes common null tokens and leaves dates as strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    posexplode,
    when,
)

from starclean.functions.numbers import is_integer_string, parse_number
from starclean.sources.csv_files import read_numbered_records
from starclean.sources.csv_text import parse_header, null_if_missing, split_records

_INFERRED_TYPE = """
    CASE WHEN count(number) < count(cell) THEN 'string'
         WHEN bool_and(is_whole) THEN 'bigint'
         ELSE 'double' END
"""


def infer_columns(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's type, position, row count, non-null count and sum, per group of files.

    A column is ``bigint`` if all values are numbers without a decimal point or exponent, otherwise
    ``double`` if all values are numeric or the column is entirely null, and otherwise ``string``.
    """
    return _infer_column_stats(_records_with_header(files.select(*by, "content")), by)


def _infer_column_stats(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    is_data_row = col("record_no") > 0
    cell = col("cell")
    cells = (
        records.select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("cell", when(is_data_row, null_if_missing(get("fields", "place"))))
        .withColumns(
            {"number": parse_number(cell), "is_whole": is_integer_string(cell)}
        )
    )
    column_stats = cells.groupBy(*by, "column_name").agg(
        expr(f"{_INFERRED_TYPE} AS inferred_type"),
        (F.min("place") + 1).alias("column_no"),
        count_if(is_data_row & (col("place") == 0)).alias("first_cells"),
        count(cell).alias("non_null_count"),
        F.sum("number").alias("total"),
    )
    # Every record has exactly one first cell, regardless of its file's column order.
    row_count = F.sum("first_cells").over(Window.partitionBy(*by))
    return column_stats.select(
        *by,
        "column_name",
        "column_no",
        "inferred_type",
        row_count.alias("row_count"),
        "non_null_count",
        when(col("inferred_type") != "string", col("total")).alias("value_sum"),
    )


def parse_with_inferred_types(files: DataFrame) -> DataFrame:
    """Parse the files into records with inferred types, plus ``file_id`` and ``record_no``."""
    return _cast_to_inferred_types(
        _records_with_header(files.select("file_id", "content"))
    )


def _cast_to_inferred_types(records: DataFrame) -> DataFrame:
    columns = (
        _infer_column_stats(records)
        .select("column_no", "column_name", "inferred_type")
        .collect()
    )
    typed_columns = []
    for _, name, dtype in sorted(columns):
        index = array_position("header", name).cast("int") - 1
        text = null_if_missing(get("fields", index))
        typed_columns.append(
            (text if dtype == "string" else parse_number(text).cast(dtype)).alias(name)
        )
    return records.filter("record_no > 0").select(
        "file_id", "record_no", *typed_columns
    )


def read_csv_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file or folder of any size, inferring types like ``parse_with_inferred_types``."""
    return _cast_to_inferred_types(read_numbered_records(spark, location))


def _records_with_header(files: DataFrame) -> DataFrame:
    return split_records(files.withColumn("header", parse_header(col("content"))))
