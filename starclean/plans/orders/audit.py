"""Audits of order batch data quality, skipped order versions and warehouse integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, struct

from starclean.functions.flags import holds
from starclean.functions.numbers import parse_number, percentage
from starclean.operators.columns import unpivot_groups
from starclean.operators.constraints import (
    check,
    count_violations,
    foreign_key,
    not_null,
    primary_key,
    unique,
)
from starclean.plans.orders import rules
from starclean.plans.orders.schema import PRIMARY_KEYS

# Constraints the source data would have to satisfy to be loaded as facts without cleaning.
SOURCE_CONSTRAINTS = {
    "order_id_primary_key": primary_key("orders", "order_id"),
    "customer_foreign_key": foreign_key("orders", "customer_id", "customers"),
    "product_foreign_key": foreign_key("orders", "product_id", "products"),
    "quantity_not_null": not_null("orders", "quantity"),
    "quantity_positive": check("orders", "quantity > 0"),
    "unit_price_not_negative": check("orders", "unit_price >= 0"),
    "discount_in_range": check("orders", "discount_pct BETWEEN 0 AND 100"),
    "product_name_unique": unique("products", "product_name"),
    "category_not_null": not_null("products", "category"),
}

# Invariants that hold for the warehouse after any sequence of loads, interruptions and replays.
WAREHOUSE_CONSTRAINTS = {
    **{
        f"{table}_primary_key": primary_key(table, key)
        for table, key in PRIMARY_KEYS.items()
    },
    "customer_id_unique": primary_key("dim_customer", "customer_id"),
    "product_id_unique": primary_key("dim_product", "product_id"),
    "full_date_unique": primary_key("dim_date", "full_date"),
    "fact_keys_not_null": not_null(
        "fact_sales", "date_key", "customer_key", "product_key"
    ),
    "date_foreign_key": foreign_key("fact_sales", "date_key", "dim_date"),
    "customer_foreign_key": foreign_key("fact_sales", "customer_key", "dim_customer"),
    "product_foreign_key": foreign_key("fact_sales", "product_key", "dim_product"),
    "net_within_gross": check("fact_sales", "net_amount BETWEEN 0 AND gross_amount"),
    "reject_explained": not_null("quarantine", "reason_code", "source_batch"),
    "reject_batch_logged": foreign_key(
        "quarantine", "source_batch", "run_log", "batch_name"
    ),
    "log_counts_add_up": check("run_log", "rows_read = rows_valid + rows_rejected"),
}

# Reconciliation checks: each table's row count must equal the sum of a run log column.
LOGGED_COUNTS = {
    "facts_match_log": ("fact_sales", "rows_loaded"),
    "rejects_match_log": ("quarantine", "rows_rejected"),
}


def prepare_source_tables(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> Mapping[str, DataFrame]:
    """Parse the numeric order columns and return the tables keyed for ``SOURCE_CONSTRAINTS``."""
    typed = orders.withColumns(
        {name: parse_number(col(name)) for name in rules.METRIC_COLUMNS}
    )
    return {"orders": typed, "customers": customers, "products": products}


def check_warehouse_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``WAREHOUSE_CONSTRAINTS`` violations and reconcile row counts with the run log."""
    report = count_violations(tables, WAREHOUSE_CONSTRAINTS)
    for name, (table, count_col) in LOGGED_COUNTS.items():
        logged = tables["run_log"].selectExpr(f"{count_col} AS balance")
        stored = tables[table].selectExpr("-count(*) AS balance")
        reconciliation = logged.union(stored).selectExpr(
            f"'{name}' AS constraint_name",
            "abs(sum(balance)) AS violations",
            "sum(balance) = 0 AS passed",
        )
        report = report.unionByName(reconciliation)
    return report


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the orders' customer and product ids missing from the master data, including nulls.

    Ids are aggregated before the join to avoid skew from high-volume customers.
    """
    keys = ["dimension", "missing_id"]
    stack_expr = "stack(2, 'customer', customer_id, 'product', product_id) AS (dimension, missing_id)"
    grouped = orders.selectExpr(stack_expr, "batch_no").groupBy(*keys)
    id_stats = grouped.agg(
        count("*").alias("row_count"),
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
    )
    customer_ids = customers.selectExpr("'customer'", "customer_id")
    master_ids = customer_ids.union(
        products.selectExpr("'product'", "product_id")
    ).toDF(*keys)
    return id_stats.join(master_ids, keys, "left_anti")


def compute_reject_rates(validated: DataFrame) -> DataFrame:
    """Compute the reject count and percentage per batch and reason code, including zero counts."""
    reasons = list(rules.VALIDATION_RULES)
    grouped_counts = (
        validated.groupBy("batch_no", "reason_code").count().groupBy("batch_no")
    )
    batch_counts = grouped_counts.agg(
        expr("sum(count) AS batch_rows"),
        *(expr(f"sum(IF(reason_code = '{r}', count, 0)) AS {r}") for r in reasons),
    )
    by_reason = {reason: {"rejected_rows": col(reason)} for reason in reasons}
    reject_pct = percentage(col("rejected_rows"), col("batch_rows")).alias("reject_pct")
    return unpivot_groups(
        batch_counts, "reason_code", by_reason, "batch_no", "batch_rows"
    ).select("batch_no", "reason_code", "rejected_rows", "batch_rows", reject_pct)


def find_skipped_versions(priced_orders: DataFrame) -> DataFrame:
    """Return the order versions an insert-only load skips, each paired with the stored version.

    Each order's window partition contains at most one row per batch.
    """
    versions = rules.collapse_versions_per_batch(
        priced_orders, ["net_amount", "updated_at"]
    )
    first_version = first(struct("batch_no", "net_amount", "updated_at")).over(
        Window.partitionBy("order_id").orderBy("batch_no")
    )
    return (
        versions.withColumn("stored", first_version)
        .filter("batch_no > stored.batch_no")
        .withColumn("is_newer", holds(expr("updated_at > stored.updated_at")))
        .selectExpr(
            "batch_no",
            "order_id",
            "stored.batch_no AS loaded_batch_no",
            "stored.net_amount AS stored_net_amount",
            "net_amount AS skipped_net_amount",
            "is_newer",
        )
    )
