"""Web shop jobs and reports over the ``shop_orders`` table in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starclean.functions.dates import parse_date
from starclean.functions.flags import is_unparseable
from starclean.functions.money import parse_money
from starclean.operators.columns import LINE_NO, select_output_columns
from starclean.operators.dimensions import build_first_seen_dimension
from starclean.plans.shop import audit, star
from starclean.plans.shop.categories import compute_holdout_accuracy, predict_categories
from starclean.plans.shop.cleaning import clean_orders, normalize_names
from starclean.runtime.scratch import materialize, new_scratch_path
from starclean.sources.tables import SHOP_ORDERS, read_for_parsing, read_table
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def shop_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with normalized text, typed values and recomputed amounts."""
    orders_df = clean_orders(read_table(spark, data_dir, "shop_orders"))
    return select_output_columns(orders_df, *SHOP_ORDERS, "unreadable")


def parse_currency(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse prices and stated amounts. Flag unparseable values, or fail if ``strict``."""
    columns = ["unit_price", "amount"]
    raw_cols = {name: col(f"raw_{name}") for name in columns}
    flags = {
        f"{name}_junk": is_unparseable(raw_cols[name], col(name)) for name in columns
    }
    orders_df = read_for_parsing(spark, data_dir, "shop_orders")
    parsed_df = orders_df.withColumnsRenamed(
        {name: f"raw_{name}" for name in columns}
    ).withColumns({name: parse_money(raw_cols[name], strict) for name in columns})
    return select_output_columns(
        parsed_df.withColumns(flags), LINE_NO, *columns, *flags
    )


def parse_date_monthfirst(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse order dates as month-first. Flag unparseable values, or fail if ``strict``."""
    orders_df = read_for_parsing(spark, data_dir, "shop_orders").withColumnRenamed(
        "order_date", "raw"
    )
    raw_col = col("raw")
    parsed_df = orders_df.withColumn("order_date", parse_date(raw_col, strict=strict))
    parse_failed = is_unparseable(raw_col, col("order_date"))
    return parsed_df.select(LINE_NO, "order_date", parse_failed.alias("unreadable"))


def shop_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct name and email pairs with consecutive surrogate keys in first-seen order."""
    orders_df = normalize_names(read_for_parsing(spark, data_dir, "shop_orders"))
    return build_first_seen_dimension(
        orders_df, star.CUSTOMER_NATURAL_KEY, "customer_id"
    )


def shop_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product and category pairs with surrogate keys in first-seen order."""
    orders_df = normalize_names(read_for_parsing(spark, data_dir, "shop_orders"))
    return build_first_seen_dimension(orders_df, star.PRODUCT_NATURAL_KEY, "product_id")


def shop_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema in a new warehouse; return denormalized facts with ``published``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "shop-star"))
    refresh = star.refresh_star(read_table(spark, data_dir, "shop_orders"), warehouse)
    tables = warehouse.tables() if refresh.published else refresh.star
    facts_df = star.join_dimensions(tables)
    return select_output_columns(
        facts_df.withColumn("published", lit(refresh.published))
    )


def shop_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customer names by spend, computed directly from the cleaned orders."""
    return select_output_columns(
        star.rank_spenders(clean_orders(read_table(spark, data_dir, "shop_orders")))
    )


def shop_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stated amounts, which cleaning discards, with the recomputed amounts."""
    return select_output_columns(
        audit.reconcile_stated_amounts(read_table(spark, data_dir, "shop_orders"))
    )


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and log the holdout accuracy."""
    predictions_df = materialize(_get_category_predictions(spark, data_dir))
    log.info(
        "Category model on held-out products: %s",
        compute_holdout_accuracy(predictions_df).first(),
    )
    return predictions_df


def category_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's holdout accuracy for each known category."""
    return select_output_columns(
        compute_holdout_accuracy(
            _get_category_predictions(spark, data_dir), "known_category"
        )
    )


def _get_category_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_categories(clean_orders(read_table(spark, data_dir, "shop_orders")))
