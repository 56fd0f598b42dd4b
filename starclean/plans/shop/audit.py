"""Audit of the values that web shop cleaning silently discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starclean.functions.flags import first_matching_label
from starclean.functions.money import parse_money
from starclean.plans.shop.cleaning import clean_orders

# How a stated amount compares with quantity * price. The first matching condition applies.
AMOUNT_STATUS_CONDITIONS = {
    "missing": "stated_text IS NULL",
    "junk": "stated IS NULL",
    "not_computable": "amount IS NULL",
    "overstated": "stated > amount",
    "understated": "stated < amount",
    "agrees": "true",
}


def reconcile_stated_amounts(raw_orders_df: DataFrame) -> DataFrame:
    """Return the cleaned order count and the stated and recomputed totals per amount status."""
    orders_df = clean_orders(raw_orders_df.withColumn("stated_text", col("amount")))
    parsed_df = orders_df.withColumn("stated", parse_money(col("stated_text")))
    return parsed_df.groupBy(
        first_matching_label(AMOUNT_STATUS_CONDITIONS).alias("verdict")
    ).agg(
        count("*").alias("order_count"),
        F.sum("stated").alias("stated_total"),
        F.sum("amount").alias("recomputed_total"),
    )
