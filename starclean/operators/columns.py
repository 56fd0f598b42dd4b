"""Helpers for columns, schemas and small literal DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, stack
from pyspark.sql.types import DecimalType

# Maps column names to SQL types, in column order.
Schema = Mapping[str, str]

# A row's position in its source. It is unique and non-null, may have any orderable type, and is
# the only sort key used to define "first" and "last".
LINE_NO = "line_no"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark readers accept."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def string_schema(*names: str) -> dict[str, str]:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


def data_columns(names: Iterable[str]) -> list[str]:
    """Return the column names excluding ``LINE_NO``."""
    return [name for name in names if name != LINE_NO]


def to_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct for null-safe, field-by-field comparison."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def row_key_sql(names: Iterable[str]) -> str:
    """Build SQL for a composite string key that matches only if all the named columns match."""
    return f"to_json(array({', '.join(f'string({quoted(name)})' for name in names)}))"


def digest(names: Iterable[str]) -> Column:
    """Return the 32-byte SHA-256 hash of the named columns, for use in row comparisons."""
    return F.expr(f"unhex(sha2({row_key_sql(names)}, 256))")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    casts = (
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*casts)


def add_missing_columns(
    df: DataFrame, schema: Schema, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Add the schema columns missing from ``df``. Nulls in existing columns are not filled."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: lit((defaults or {}).get(name)).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def select_output_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns (default: all), casting decimals to doubles as the final step."""
    dtypes = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *(
            (
                f"double({quoted(name)}) AS {quoted(name)}"
                if isinstance(dtypes[name], DecimalType)
                else quoted(name)
            )
            for name in names or dtypes
        )
    )


def literal_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{to_ddl(schema)}>>"
    )
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.filter("false")


def unpivot_groups(
    df: DataFrame,
    label_col: str,
    groups: Mapping[Any, Mapping[str, Column]],
    *id_cols: str,
) -> DataFrame:
    """Unpivot to one row per input row and group, with ``id_cols``, its label and its values."""
    value_cols = list(next(iter(groups.values())))
    exprs = [
        expr for key, group in groups.items() for expr in (lit(key), *group.values())
    ]
    return df.select(
        *id_cols, stack(lit(len(groups)), *exprs).alias(label_col, *value_cols)
    )
