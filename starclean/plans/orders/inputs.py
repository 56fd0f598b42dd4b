"""Read order batches and master data from tables or workbooks into a common schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from starclean.functions.dates import parse_timestamp
from starclean.functions.flags import first_matching_label, holds
from starclean.operators.columns import LINE_NO, add_missing_columns, row_key_sql
from starclean.operators.dedup import COPIES_COL, deduplicate_by_key
from starclean.operators.lookup import lookup
from starclean.plans.orders.schema import BATCH_PREFIX, parse_batch_number
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize
from starclean.sources.tables import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    WrongSource,
    read_for_parsing,
    read_table,
)
from starclean.sources.workbooks import scan_sheets

ORDER_SHEET_PATTERN = f"{BATCH_PREFIX}[0-9]+"

# A sheet may provide the order timestamp in either column; the first takes precedence.
ORDER_TIME_COLUMNS = ("order_datetime", "order_date")
DATE_COLUMNS = (*ORDER_TIME_COLUMNS, "updated_at")

# Applied to every order from a sheet that has no discount column.
DEFAULT_DISCOUNT = "0"


@dataclass(frozen=True)
class OrderInput:
    """Input to a load: aligned order rows, row counts per batch and both master tables.

    For file-based input, ``unreadable`` lists the files the load reports as unreadable.
    """

    rows: DataFrame
    batch_sizes: Mapping[int, int]
    customers: DataFrame
    products: DataFrame
    unreadable: DataFrame | None = None


def align_columns(orders: DataFrame, lacks_discount: Column) -> DataFrame:
    """Align rows from sheets with different columns to a common schema.

    The discount defaults to 0 if the sheet has no discount column, but an empty cell stays null.
    ``order_time_text`` is the first non-empty time value and ``date_source`` names its column.
    """
    if "discount_pct" not in orders.columns:
        lacks_discount = lit(True)
    time_cols = {name: nullif(col(name), lit("")) for name in ORDER_TIME_COLUMNS}
    return add_missing_columns(orders, ORDER_FIELDS).withColumns(
        {
            "order_time_text": coalesce(*time_cols.values()),
            "date_source": first_matching_label(
                {name: isnotnull(c) for name, c in time_cols.items()}
            ),
            "discount_pct": when(lacks_discount, DEFAULT_DISCOUNT).otherwise(
                col("discount_pct")
            ),
            "discount_defaulted": lacks_discount,
        }
    )


def align_batches(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Align batches using the headers in ``sheets``. With no header, assume all columns exist."""
    lacks_discount = ~holds(array_contains("column_names", "discount_pct"))
    headers = sheets.select("batch_no", lacks_discount.alias("_lacks_discount"))
    flagged = lookup(orders, headers, ["batch_no"])
    return align_columns(flagged, holds(col("_lacks_discount"))).drop("_lacks_discount")


def read_aligned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``order_batches`` and align its columns using the headers in ``batch_sheets``."""
    orders = read_for_parsing(spark, data_dir, "order_batches")
    return align_batches(orders, read_table(spark, data_dir, "batch_sheets"))


def read_masters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the customer and product master tables."""
    customers = read_table(spark, data_dir, "customer_master")
    return customers, read_table(spark, data_dir, "product_master")


def read_masters_as_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the masters as dimensions on natural keys, for use when no key is stored or output."""
    customers, products = read_masters(spark, data_dir)
    return (
        customers.withColumn("customer_key", col("customer_id")),
        products.withColumn("product_key", col("product_id")),
    )


def count_rows_per_batch(
    orders: DataFrame, sheets: DataFrame | None = None
) -> dict[int, int]:
    """Count the rows in each batch, including empty batches listed in ``sheets``."""
    counts = orders.selectExpr("batch_no", "1L AS size")
    if sheets is not None:
        counts = counts.union(sheets.selectExpr("batch_no", "0L AS size").dropna())
    batch_sizes = dict(counts.groupBy("batch_no").sum("size").collect())
    if None in batch_sizes:
        raise WrongSource(f"{batch_sizes[None]} order rows have no batch_no")
    return batch_sizes


def fingerprint_batches(orders: DataFrame) -> dict[int, str]:
    """Compute a checksum of the values and row positions of each non-empty batch."""
    row_hash = xxhash64(expr(row_key_sql([LINE_NO, *ORDER_FIELDS]))).cast("decimal(38)")
    return dict(
        orders.groupBy("batch_no").agg(F.sum(row_hash).cast("string")).collect()
    )


def read_input_from_tables(spark: SparkSession, data_dir: str) -> OrderInput:
    """Read the load input from the ``order_batches``, ``batch_sheets`` and master tables."""
    tables = (
        read_table(spark, data_dir, name) for name in ("order_batches", "batch_sheets")
    )
    orders, batch_sizes = together(
        spark,
        lambda: read_aligned_orders(spark, data_dir),
        lambda: count_rows_per_batch(*tables),
    )
    return OrderInput(orders, batch_sizes, *read_masters(spark, data_dir))


def read_input_from_workbooks(workbooks: DataFrame) -> OrderInput:
    """Read the load input from all readable workbooks, ordered by workbook and then by row.

    Order sheets with the same name form one batch. Master data keeps the first row for each id.
    """
    columns = list({**ORDER_FIELDS, **CUSTOMER_FIELDS, **PRODUCT_FIELDS})
    sheet_pattern = f"customers|products|{ORDER_SHEET_PATTERN}"
    scan = scan_sheets(
        workbooks,
        sheet_pattern,
        columns,
        DATE_COLUMNS,
        {"discount_pct": DEFAULT_DISCOUNT},
    )
    rows = scan.rows().withColumn(LINE_NO, struct("workbook_id", "row_no"))
    sheet_col = col("sheet_name")
    batch_no = parse_batch_number(sheet_col)

    def read_master(sheet_name: str, cols: Sequence[str]) -> DataFrame:
        master = rows.filter((sheet_col == sheet_name) & isnotnull(cols[0])).select(
            LINE_NO, *cols
        )
        return materialize(deduplicate_by_key(master, cols[0]).drop(COPIES_COL))

    orders = rows.filter(isnotnull(batch_no)).withColumns(
        {"batch_no": batch_no, "updated_at": parse_timestamp(col("updated_at"))}
    )
    sheets = scan.sheets().withColumn("batch_no", batch_no)
    batch_sizes, customers, products = together(
        workbooks.sparkSession,
        lambda: count_rows_per_batch(orders, sheets),
        lambda: read_master("customers", list(CUSTOMER_FIELDS)),
        lambda: read_master("products", list(PRODUCT_FIELDS)),
    )
    aligned = align_columns(orders, lacks_discount=lit(False))
    return OrderInput(aligned, batch_sizes, customers, products, scan.unreadable())
