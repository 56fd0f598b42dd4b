"""The store star schema and its constraint-checked full refresh.

A dimension needs only the first occurrence of each distinct raw value. It is built and normalized
from those rows, so that work scales with the number of stores and products rather than sales.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from starclean.functions.dates import date_key
from starclean.functions.money import total_after_discount_percent
from starclean.operators.columns import LINE_NO
from starclean.operators.constraints import (
    get_failed_constraints,
    check,
    foreign_key,
    not_null,
    primary_key,
    unique,
)
from starclean.operators.dedup import COPIES_COL, drop_copies
from starclean.operators.dimensions import (
    build_coded_dimension,
    with_calendar_attributes,
)
from starclean.operators.impute import first_where
from starclean.operators.lookup import lookup
from starclean.operators.profile import row_counts
from starclean.plans.refresh import RefreshResult, StarSchema, publish
from starclean.plans.store.cleaning import (
    DEFECT_CONDITIONS,
    deduplicate_logs,
    first_region,
    flag_valid_sales,
    with_normalized_text,
)
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize, materialize_large
from starclean.sources.inputs import read_input
from starclean.sources.tables import STORE_LOGS
from starclean.sources.warehouse import Warehouse

# Format of the product surrogate key, filled with the product's position in catalogue order.
PRODUCT_CODE = "PROD-%03d"

# Row-level checks that every fact must pass.
FACT_RULES = {
    "sale_id_not_null": "sale_id IS NOT NULL",
    "store_code_not_null": "store_code IS NOT NULL",
    "quantity_positive": "quantity > 0",
    "unit_price_not_negative": "unit_price >= 0",
    "discount_in_range": "discount_percent BETWEEN 0 AND 100",
    "total_amount_not_negative": "total_amount >= 0",
}
MEASURES = ("quantity", "unit_price", "discount_percent")

CONSTRAINTS = {
    "location_primary_key": primary_key("dim_location", "store_code"),
    "location_not_null": not_null("dim_location", "branch", "province", "region"),
    "product_primary_key": primary_key("dim_product", "product_id"),
    "product_name_unique": unique("dim_product", "product_name"),
    "product_not_null": not_null("dim_product", "product_name", "category"),
    "date_primary_key": primary_key("dim_date", "date_id"),
    "full_date_unique": unique("dim_date", "full_date"),
    "full_date_not_null": not_null("dim_date", "full_date"),
    "sale_id_unique": unique("fact_sales", "sale_id"),
    "sale_not_null": not_null(
        "fact_sales", "date_id", "product_id", *MEASURES, "total_amount"
    ),
    **{name: check("fact_sales", rule) for name, rule in FACT_RULES.items()},
    "location_foreign_key": foreign_key("fact_sales", "store_code", "dim_location"),
    "product_foreign_key": foreign_key("fact_sales", "product_id", "dim_product"),
    "date_foreign_key": foreign_key("fact_sales", "date_id", "dim_date"),
}


def stage_sales(logs: DataFrame) -> DataFrame:
    """Stage the first line of each sale, typed and with its total amount.

    The result is materialized because every table reads it.
    """
    total = total_after_discount_percent(*map(col, MEASURES))
    return materialize_large(deduplicate_logs(logs).withColumn("total_amount", total))


def dim_location(lines: DataFrame) -> DataFrame:
    """Build one row per store with a sale: its region and its first sale's branch and province."""
    distinct_values = _distinct_line_values(
        lines, "store_code", "branch", "province", "region"
    )
    first_sale_attributes = [
        first_where(name, col("is_sale")) for name in ("branch", "province")
    ]
    stores = _aggregate_keys_with_sales(
        distinct_values, "store_code", *first_sale_attributes, first_region()
    )
    return with_normalized_text(stores, "branch", "province", "region")


def dim_product(lines: DataFrame) -> DataFrame:
    """Build one row per product sold, with the category of its first sale.

    Surrogate keys are assigned in order of category and product name.
    """
    distinct_values = _distinct_line_values(lines, "product_name", "category")
    sold = _aggregate_keys_with_sales(
        distinct_values, "product_name", first_where("category", col("is_sale"))
    )
    products = with_normalized_text(sold, "category")
    return build_coded_dimension(
        products, ["category", "product_name"], "product_id", PRODUCT_CODE
    )


def dim_date(lines: DataFrame) -> DataFrame:
    """Build one row per day that has a sale."""
    return with_calendar_attributes(
        _aggregate_keys_with_sales(lines, "sale_date").toDF("full_date"), "date_id"
    )


def fact_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build one row per sale, with its dimension keys and discounted total."""
    product_ids = products.select("product_name", "product_id")
    date_id = date_key(col("sale_date")).alias("date_id")
    return lookup(lines.filter("is_sale"), product_ids, ["product_name"]).select(
        "sale_id", date_id, "store_code", "product_id", *MEASURES, "total_amount"
    )


def build_star(
    staged: DataFrame, drop_for: Collection[str] = tuple(DEFECT_CONDITIONS)
) -> StarSchema:
    """Build the four star schema tables from staged lines with none of the ``drop_for`` defects."""
    lines = flag_valid_sales(staged, drop_for)
    products, locations, dates = together(
        staged.sparkSession,
        lambda: dim_product(lines),
        lambda: materialize(dim_location(lines)),
        lambda: materialize(dim_date(lines)),
    )
    return {
        "dim_location": locations,
        "dim_product": products,
        "dim_date": dates,
        "fact_sales": fact_sales(lines, products),
    }


def prepare_refresh(
    staged: DataFrame, drop_for: Collection[str] = tuple(DEFECT_CONDITIONS)
) -> RefreshResult:
    """Build the star schema and validate its constraints without writing to a warehouse.

    A defect not listed in ``drop_for`` fails the whole refresh instead of dropping a single line.
    """
    star = build_star(staged, drop_for)
    # Materialize the facts so that validating, counting and writing them runs the join only once.
    star = {**star, "fact_sales": materialize_large(star["fact_sales"])}
    violations, counts = together(
        staged.sparkSession,
        lambda: get_failed_constraints(star, CONSTRAINTS),
        lambda: _row_counts(staged, star),
    )
    return RefreshResult(star, violations, counts)


def refresh_star(logs: DataFrame, warehouse: Warehouse) -> RefreshResult:
    """Rebuild the star schema from raw logs and publish it unless it violates a constraint."""
    return publish(warehouse, prepare_refresh(stage_sales(logs)))


def run_refresh(spark: SparkSession, source: str, warehouse: str) -> RefreshResult:
    """Read a Parquet table or CSV files from ``source`` and refresh the stored star schema."""
    logs = read_input(spark, source, STORE_LOGS)
    return refresh_star(logs, Warehouse(spark, warehouse))


def _distinct_line_values(lines: DataFrame, *columns: str) -> DataFrame:
    return drop_copies(lines.select(LINE_NO, "is_sale", *columns))


def _aggregate_keys_with_sales(
    lines: DataFrame, key: str, *attributes: Column
) -> DataFrame:
    """Aggregate ``attributes`` by ``key``, keeping only keys with at least one ``is_sale`` line."""
    members = lines.groupBy(key).agg(bool_or("is_sale").alias("has_sale"), *attributes)
    return members.filter("has_sale").drop("has_sale")


def _row_counts(lines: DataFrame, star: StarSchema) -> dict[str, int]:
    """Count the raw rows, the rows that repeat a sale id, and the rows in each built table."""
    raw_count = f"coalesce(sum({COPIES_COL}), 0)"
    input_counts = lines.selectExpr(
        f"stack(2, 'raw_rows', {raw_count}, 'repeated_sale_ids', {raw_count} - count(*))"
    )
    return dict(input_counts.union(row_counts(star)).collect())
