"""Product sales report across all three star schemas, built from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.columns import select_output_columns
from starclean.plans.orders import load
from starclean.plans.products.conform import conform_products, aggregate_product_sales
from starclean.plans.shop import star as shop
from starclean.plans.store import star as store
from starclean.runtime.parallel import together
from starclean.runtime.scratch import new_scratch_path
from starclean.sources.tables import table_location
from starclean.sources.warehouse import Warehouse


def conformed_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's sales across the web shop, stores and order batches, matched by name."""
    shop_orders_path, store_logs_path = (
        table_location(data_dir, name) for name in ("shop_orders", "store_logs")
    )
    scratch_dir = new_scratch_path(spark, "stars")
    load_results = together(
        spark,
        lambda: shop.run_refresh(spark, shop_orders_path, f"{scratch_dir}/shop").star,
        lambda: store.run_refresh(spark, store_logs_path, f"{scratch_dir}/store").star,
        lambda: load.run_load(
            spark, data_dir, f"{scratch_dir}/order", load.BACKFILL_OPTIONS
        ).tables(),
    )
    stars = dict(zip(("shop", "store", "order"), load_results, strict=True))
    warehouse = Warehouse(spark, f"{scratch_dir}/products")
    conform_products(stars, warehouse)
    return select_output_columns(aggregate_product_sales(stars, warehouse.tables()))
