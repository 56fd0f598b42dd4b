"""Schemas and Parquet readers for the raw tables."""

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.columns import LINE_NO, Schema, to_ddl, string_schema
from starclean.runtime import storage

SHOP_ORDERS = {
    LINE_NO: "bigint",
    "order_id": "string",
    "customer_name": "string",
    "email": "string",
    "product": "string",
    "category": "string",
    "order_date": "string",
    "quantity": "bigint",
    "unit_price": "string",
    "amount": "string",
}
STORE_LOGS = {
    LINE_NO: "bigint",
    "sale_id": "string",
    "store_code": "string",
    "branch": "string",
    "province": "string",
    "region": "string",
    "product_name": "string",
    "category": "string",
    "sale_date": "string",
    "quantity": "string",
    "unit_price": "string",
    "discount_percent": "string",
}
WEB_TRANSACTIONS = {
    LINE_NO: "bigint",
    "transaction_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_email": "string",
    "gender": "string",
    "province": "string",
    "payment_method": "string",
    "order_date": "string",
    "load_timestamp": "string",
    "quantity": "string",
    "unit_price": "string",
    "discount_rate": "string",
    "transaction_amount": "string",
    "order_status": "string",
    "is_promotion": "string",
}

# Order, customer and product fields, shared by tables and worksheets.
ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "order_datetime": "string",
    "order_date": "string",
    "quantity": "string",
    "unit_price": "string",
    "discount_pct": "string",
    "payment_method": "string",
    "sales_channel": "string",
    "updated_at": "timestamp_ntz",
}
CUSTOMER_FIELDS = string_schema("customer_id", "customer_name", "province", "segment")
PRODUCT_FIELDS = string_schema("product_id", "product_name", "category")

ORDER_BATCHES = {LINE_NO: "bigint", "batch_no": "bigint", **ORDER_FIELDS}
CSV_EXPORTS = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "content": "binary",
}

# Maps each feed to the schema whose data columns appear in its CSV files.
FEED_SCHEMAS = {"shop": SHOP_ORDERS, "store": STORE_LOGS, "web": WEB_TRANSACTIONS}

RAW_SCHEMAS: dict[str, Schema] = {
    "shop_orders": SHOP_ORDERS,
    "store_logs": STORE_LOGS,
    "web_transactions": WEB_TRANSACTIONS,
    "order_batches": ORDER_BATCHES,
    "batch_sheets": {"batch_no": "bigint", "column_names": "array<string>"},
    "customer_master": {**CUSTOMER_FIELDS, LINE_NO: "bigint"},
    "product_master": {**PRODUCT_FIELDS, LINE_NO: "bigint"},
    "customer_additions": {LINE_NO: "bigint", **CUSTOMER_FIELDS},
    "order_repairs": {
        LINE_NO: "bigint",
        "order_line_no": "bigint",
        **string_schema("column_name", "new_value"),
    },
    "csv_exports": CSV_EXPORTS,
    "order_workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "content": "binary",
    },
}

# These columns are optional because not every order sheet includes them.
_OPTIONAL_COLUMNS = {
    "order_batches": (
        "order_datetime order_date discount_pct payment_method sales_channel updated_at".split()
    )
}

# A row group with this many rows, or this many embedded files, is worth repartitioning.
_ROW_COUNT_THRESHOLD = 30_000
_FILE_COUNT_THRESHOLD = 100
_ROW_GROUP_THRESHOLD = 4


class WrongSource(ValueError):
    """Raised when a source is unusable because a required element, such as a column, is missing."""


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, raising if a required column is missing."""
    location = table_location(data_dir, name)
    df = read_parquet(spark, location, RAW_SCHEMAS[name])
    required = [
        column
        for column in RAW_SCHEMAS[name]
        if column not in _OPTIONAL_COLUMNS.get(name, ())
    ]
    for file in islice(storage.iter_data_files(spark, location), 1):
        require_columns(location, storage.column_names(spark, file), required)
    return df


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using the schema stored in its files."""
    storage.require_source(spark, table_location(data_dir, name))
    return spark.read.parquet(table_location(data_dir, name))


def require_columns(
    source: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``WrongSource`` if a required column is missing, ignoring the source's case."""
    present_names = {name.lower() for name in present}
    if missing := [name for name in required if name not in present_names]:
        raise WrongSource(f"{source} lacks the columns {', '.join(missing)}")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table for expensive per-row processing, repartitioning it if needed."""
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, name), table_location(data_dir, name)
    )


def read_parquet(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    storage.require_source(spark, location)
    return spark.read.schema(to_ddl(schema)).parquet(location)


def repartition_if_few_row_groups(df: DataFrame, location: str) -> DataFrame:
    """Repartition a Parquet scan by its unique first column if it has only a few large row groups.

    Each row group is read by a single task. Tables with more row groups, including all large
    tables, are returned unchanged to avoid a shuffle. Only the first few footers are read.
    """
    spark = df.sparkSession
    files = storage.iter_data_files(spark, location)
    row_group_sizes = (
        size for file in files for size in storage.iter_row_group_sizes(spark, file)
    )
    sizes = list(islice(row_group_sizes, _ROW_GROUP_THRESHOLD + 1))
    parallelism = spark.sparkContext.defaultParallelism
    min_rows = (
        _FILE_COUNT_THRESHOLD if "content" in df.columns else _ROW_COUNT_THRESHOLD
    )
    if (
        len(sizes) > min(_ROW_GROUP_THRESHOLD, parallelism // 2)
        or max(sizes, default=0) < min_rows
    ):
        return df
    return df.repartition(parallelism, df.columns[0])
