"""Sales reports over the store star schema, whether freshly built or read from a warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from starclean.operators.dimensions import star_join
from starclean.operators.numbering import get_top_rows
from starclean.plans.refresh import StarSchema

TOP_BRANCH_PRODUCTS = 10


def sales_in_detail(star: StarSchema) -> DataFrame:
    """Join each sale to its store, product and date. Sales without a store code are dropped."""
    dimensions = {
        "store_code": star["dim_location"],
        "product_id": star["dim_product"],
        "date_id": star["dim_date"],
    }
    return star_join(star["fact_sales"], dimensions, spread_by="sale_id")


def top_branch_products(
    star: StarSchema, count: int = TOP_BRANCH_PRODUCTS
) -> DataFrame:
    """Return the top branch and product pairs by revenue.

    Stores with the same region and branch name are aggregated together.
    """
    group_columns = ["region", "branch", "category", "product_name"]
    totals = sales_in_detail(star).groupBy(*group_columns).agg(*_totals())
    return get_top_rows(totals, [desc("total_sales"), *group_columns], count)


def sales_by_month(star: StarSchema) -> DataFrame:
    """Aggregate sale count, store count, quantity and revenue by region, category and month."""
    grouped = sales_in_detail(star).groupBy("region", "category", "year", "month")
    store_count = count_distinct("store_code").alias("store_count")
    return grouped.agg(F.count("*").alias("sale_count"), store_count, *_totals())


def _totals() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_sales"),
    ]
