"""The web shop star schema, its full refresh and the top spenders report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from starclean.functions.money import format_money
from starclean.operators.columns import LINE_NO
from starclean.operators.constraints import (
    get_failed_constraints,
    check,
    foreign_key,
    primary_key,
)
from starclean.operators.dimensions import build_first_seen_dimension, star_join
from starclean.operators.lookup import lookup_all
from starclean.operators.numbering import with_row_number, get_top_rows
from starclean.plans.refresh import RefreshResult, StarSchema, publish
from starclean.plans.shop.cleaning import clean_orders
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize_large
from starclean.sources.inputs import read_input
from starclean.sources.tables import SHOP_ORDERS
from starclean.sources.warehouse import Warehouse

# The export has no customer or product ids, so these columns form composite natural keys.
CUSTOMER_NATURAL_KEY = ("customer_name", "email")
PRODUCT_NATURAL_KEY = ("product", "category")

TOP_SPENDER_COUNT = 3

CONSTRAINTS = {
    "prices_and_dates_readable": check("orders", "NOT unreadable"),
    "customer_primary_key": primary_key("dim_customer", "customer_id"),
    "product_primary_key": primary_key("dim_product", "product_id"),
    "sale_primary_key": primary_key("fact_sales", "transaction_id"),
    "customer_foreign_key": foreign_key("fact_sales", "customer_id", "dim_customer"),
    "product_foreign_key": foreign_key("fact_sales", "product_id", "dim_product"),
}


def build_star(orders_df: DataFrame) -> StarSchema:
    """Build the star schema from cleaned, materialized orders, with keys in first-seen order."""
    customers_df, products_df = together(
        orders_df.sparkSession,
        lambda: build_first_seen_dimension(
            orders_df, CUSTOMER_NATURAL_KEY, "customer_id"
        ).drop("first_line_no"),
        lambda: build_first_seen_dimension(
            orders_df, PRODUCT_NATURAL_KEY, "product_id"
        ).drop("first_line_no"),
    )
    keyed_df = lookup_all(
        orders_df,
        {PRODUCT_NATURAL_KEY: products_df, CUSTOMER_NATURAL_KEY: customers_df},
    )
    columns = ["customer_id", "product_id", "amount"]
    facts_df = with_row_number(
        keyed_df.select(LINE_NO, *columns), [LINE_NO], "transaction_id"
    )
    return {
        "dim_customer": customers_df,
        "dim_product": products_df,
        "fact_sales": facts_df.select("transaction_id", *columns),
    }


def refresh_star(raw_orders_df: DataFrame, warehouse: Warehouse) -> RefreshResult:
    """Rebuild the star schema and publish it unless there are key violations or parse errors."""
    required_columns = [
        LINE_NO,
        *CUSTOMER_NATURAL_KEY,
        *PRODUCT_NATURAL_KEY,
        "amount",
        "unreadable",
    ]
    orders_df = materialize_large(clean_orders(raw_orders_df).select(*required_columns))
    star = build_star(orders_df)
    violations = get_failed_constraints({"orders": orders_df, **star}, CONSTRAINTS)
    return publish(warehouse, RefreshResult(star, violations))


def run_refresh(spark: SparkSession, source: str, warehouse: str) -> RefreshResult:
    """Refresh the stored star schema from a Parquet table or CSV files at ``source``."""
    orders_df = read_input(spark, source, SHOP_ORDERS)
    return refresh_star(orders_df, Warehouse(spark, warehouse))


def join_dimensions(star: StarSchema) -> DataFrame:
    """Join the fact table to the customer and product dimensions."""
    dimensions = {
        "customer_id": star["dim_customer"],
        "product_id": star["dim_product"],
    }
    return star_join(star["fact_sales"], dimensions, spread_by="transaction_id")


def top_spenders(star: StarSchema, count: int = TOP_SPENDER_COUNT) -> DataFrame:
    """Apply ``rank_spenders`` to a star schema, aggregating facts by customer before the join."""
    spend_df = (
        star["fact_sales"].groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    )
    return rank_spenders(spend_df.join(star["dim_customer"], "customer_id"), count)


def rank_spenders(sales_df: DataFrame, count: int = TOP_SPENDER_COUNT) -> DataFrame:
    """Return the top customer names by total ``amount``. Customers sharing a name are combined."""
    totals_df = sales_df.groupBy("customer_name").agg(
        F.sum("amount").alias("total_spend")
    )
    top_df = get_top_rows(
        totals_df, [desc_nulls_last("total_spend"), "customer_name"], count
    )
    return top_df.withColumn("total_spend_text", format_money(col("total_spend")))
