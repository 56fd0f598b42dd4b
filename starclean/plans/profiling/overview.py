"""Summary profiling of a raw source before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starclean.functions.money import parse_money
from starclean.operators import profile
from starclean.operators.columns import LINE_NO, data_columns, digest

PREVIEW_ROW_COUNT = 5

# Columns of the sales sources that are expected to be numeric.
NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "discount_percent",
    "discount_rate",
    "amount",
    "transaction_amount",
)


def get_first_rows(df: DataFrame, count: int = PREVIEW_ROW_COUNT) -> DataFrame:
    """Return the first ``count`` rows in source order. Each task emits only its local top N."""
    return df.orderBy(LINE_NO).limit(count)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, exact duplicates and duplicate groups."""
    hashes_df = df.select(digest(data_columns(df.columns)).alias("digest"))
    return profile.count_duplicates(hashes_df, ["digest"]).selectExpr(
        "row_count",
        "repeated_rows AS duplicate_rows",
        "repeated_sets AS duplicated_sets",
    )


def profile_source(df: DataFrame) -> dict[str, DataFrame]:
    """Return four summary tables for a raw source, keyed by title."""
    data_df = df.drop(LINE_NO)
    cardinality_df = profile.distinct_counts(data_df, data_df.columns)
    numeric_columns = [name for name in data_df.columns if name in NUMERIC_COLUMNS]
    numeric_exprs = {
        name: parse_money(col(name).cast("string")) for name in numeric_columns
    }
    return {
        "First rows": get_first_rows(df),
        "Columns": profile.describe_schema(data_df)
        .join(cardinality_df, "column_name")
        .orderBy("column_no"),
        "Numbers": profile.describe_numeric_columns(data_df, numeric_exprs),
        "Repeated rows": duplicate_rows(df),
    }
