"""Conform products by normalized name across three star schemas that have no common ID."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starclean.functions.text import tidy_text
from starclean.operators.lookup import lookup
from starclean.operators.numbering import with_row_number
from starclean.plans.refresh import StarSchema
from starclean.runtime.scratch import materialize
from starclean.sources.warehouse import Warehouse

DIMENSION = "dim_conformed_product"
KEY_MAP = "product_key_map"


class _StarColumns(NamedTuple):
    """Names of the product key, product name and sales amount columns in a star schema."""

    key: str
    name: str
    amount: str


STAR_COLUMNS = {
    "shop": _StarColumns("product_id", "product", "amount"),
    "store": _StarColumns("product_id", "product_name", "total_amount"),
    "order": _StarColumns("product_key", "product_name", "net_amount"),
}


def conform_products(stars: Mapping[str, StarSchema], warehouse: Warehouse) -> None:
    """Write the conformed dimension, keyed in name order, and the source-to-conformed key mapping."""
    product_dfs = (
        stars[star]["dim_product"].select(
            lit(star).alias("star"),
            col(columns.key).cast("string").alias("product_key"),
            tidy_text(col(columns.name)).alias("product_name"),
        )
        for star, columns in STAR_COLUMNS.items()
    )
    members_df = materialize(reduce(DataFrame.union, product_dfs))
    dimension_df = members_df.select("product_name").distinct()
    dimension_df = with_row_number(dimension_df, ["product_name"], "conformed_key")
    key_map_df = lookup(
        members_df, dimension_df, ["product_name"], spread_by="product_key"
    ).drop("product_name")
    warehouse.replace(
        {
            DIMENSION: dimension_df.select("conformed_key", "product_name"),
            KEY_MAP: key_map_df,
        }
    )


def aggregate_product_sales(
    stars: Mapping[str, StarSchema], conformed_tables: StarSchema
) -> DataFrame:
    """Return each conformed product's member count, sale count and sales per star schema.

    Facts are aggregated before any join.
    """
    sales_dfs = (
        stars[star]["fact_sales"]
        .groupBy(col(columns.key).alias("key"))
        .agg(count("*").alias("facts"), F.sum(columns.amount).alias("amount"))
        .withColumn("amount", col("amount").cast("decimal(35,6)"))
        .selectExpr(
            f"'{star}' AS star", "string(key) AS product_key", "facts", "amount"
        )
        for star, columns in STAR_COLUMNS.items()
    )
    members_df = conformed_tables[KEY_MAP].join(
        reduce(DataFrame.union, sales_dfs), ["star", "product_key"], "left"
    )
    sales_exprs = (
        f"coalesce(sum(IF(star = '{star}', amount, 0)), 0) {star}_sales"
        for star in STAR_COLUMNS
    )
    totals_df = members_df.groupBy("conformed_key").agg(
        expr("count(*) AS member_count"),
        expr("coalesce(sum(facts), 0) AS sale_count"),
        *map(expr, sales_exprs),
        expr("coalesce(sum(amount), 0) AS total_sales"),
    )
    return conformed_tables[DIMENSION].join(totals_df, "conformed_key")
