"""Schemas for the six order warehouse tables."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

from starclean.sources.tables import CUSTOMER_FIELDS, PRODUCT_FIELDS

# Batch names match worksheet names: this prefix followed by the batch number.
BATCH_PREFIX = "orders_batch_"

DIM_CUSTOMER = {"customer_key": "bigint", **CUSTOMER_FIELDS}
DIM_PRODUCT = {"product_key": "bigint", **PRODUCT_FIELDS}
DIM_DATE = {
    "date_key": "int",
    "full_date": "date",
    "day": "int",
    "month": "int",
    "quarter": "int",
    "year": "int",
}
FACT_SALES = {
    "order_id": "string",
    "date_key": "int",
    "customer_key": "bigint",
    "product_key": "bigint",
    "quantity": "bigint",
    "unit_price": "decimal(15,6)",
    "discount_pct": "decimal(15,6)",
    "gross_amount": "decimal(20,2)",
    "net_amount": "decimal(20,2)",
    "payment_method": "string",
    "sales_channel": "string",
    "updated_at": "timestamp_ntz",
}
QUARANTINE = {
    "quarantine_id": "bigint",
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "reason_code": "string",
    "source_batch": "string",
}
RUN_LOG = {
    "run_id": "bigint",
    "batch_name": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "rows_extracted": "bigint",
    "rows_read": "bigint",
    "rows_valid": "bigint",
    "rows_rejected": "bigint",
    "rows_loaded": "bigint",
    "status": "string",
}

# The first column of each table is its primary key.
TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "quarantine": QUARANTINE,
    "run_log": RUN_LOG,
}
PRIMARY_KEYS = {table: next(iter(schema)) for table, schema in TABLES.items()}

# Quarantine files also store each rejected row's remaining columns and source line number,
# so it can be repaired and replayed when the source is no longer available.
QUARANTINE_EXTENDED = {
    **QUARANTINE,
    "source_line": "string",
    "order_datetime": "string",
    "order_date": "string",
    "order_time_text": "string",
    "quantity": "string",
    "unit_price": "string",
    "discount_pct": "string",
    "discount_defaulted": "boolean",
    "payment_method": "string",
    "sales_channel": "string",
    "updated_at": "timestamp_ntz",
}

# Fact table schema for a warehouse that accepts corrections.
CORRECTED_FACT_SALES = {
    **FACT_SALES,
    "first_batch_no": "bigint",
    "winning_batch_no": "bigint",
}


def batch_name(batch_no: Column) -> Column:
    """Build the worksheet name for a batch number."""
    return concat(lit(BATCH_PREFIX), batch_no.cast("string"))


def parse_batch_number(name: Column) -> Column:
    """Extract the number from a batch name, or return null if the name doesn't match the pattern."""
    return regexp_extract(name, rf"^{BATCH_PREFIX}(-?\d+)\z", 1).try_cast("bigint")
