"""Reports from the order warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from starclean.operators.dimensions import star_join
from starclean.operators.numbering import with_row_number
from starclean.plans.refresh import StarSchema

# Example query for ``Warehouse.sql`` that uses all six tables to report row counts and net sales.
WAREHOUSE_OVERVIEW_SQL = """
    WITH by_customer AS (
        SELECT customer_key, count(*) AS n, sum(net_amount) AS net FROM fact_sales GROUP BY ALL
    ), by_product AS (
        SELECT product_key, count(*) AS n, sum(net_amount) AS net FROM fact_sales GROUP BY ALL
    ), by_date AS (
        SELECT date_key, count(*) AS n, sum(net_amount) AS net FROM fact_sales GROUP BY ALL
    )
    SELECT 'segment' AS topic, segment AS item, sum(n) AS row_count, sum(net) AS net_sales
    FROM by_customer JOIN dim_customer USING (customer_key) GROUP BY segment
    UNION ALL
    SELECT 'category', category, sum(n), sum(net)
    FROM by_product JOIN dim_product USING (product_key) GROUP BY category
    UNION ALL
    SELECT 'quarter', concat(year, '-Q', quarter), sum(n), sum(net)
    FROM by_date JOIN dim_date USING (date_key) GROUP BY year, quarter
    UNION ALL
    SELECT 'rejected', reason_code, count(*), NULL FROM quarantine GROUP BY reason_code
    UNION ALL
    SELECT 'loaded', batch_name, sum(rows_loaded), NULL FROM run_log GROUP BY batch_name
"""


def net_sales_by_segment(star: StarSchema) -> DataFrame:
    """Aggregate orders, customers, quantity and sales by customer segment, category and quarter."""
    dimensions = {
        "customer_key": star["dim_customer"].select("customer_key", "segment"),
        "product_key": star["dim_product"].select("product_key", "category"),
    }
    # Date keys are yyyyMMdd, so year and quarter can be derived without joining dim_date.
    sales_df = star_join(
        star["fact_sales"], dimensions, spread_by="order_id"
    ).selectExpr(
        "*",
        "int(date_key div 10000) AS year",
        "int((date_key div 100 % 100 + 2) div 3) AS quarter",
    )
    return sales_df.groupBy("segment", "category", "year", "quarter").agg(
        count("*").alias("order_count"),
        count_distinct("customer_key").alias("customer_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("gross_amount").alias("gross_sales"),
        F.sum("net_amount").alias("net_sales"),
    )


def load_times(star: StarSchema) -> DataFrame:
    """Return the duration of each logged batch, ranked slowest first."""
    durations_df = star["run_log"].selectExpr(
        *"run_id batch_name rows_extracted rows_loaded started_at ended_at".split(),
        "CAST(ended_at - started_at AS decimal(18, 6)) AS elapsed_seconds",
    )
    ranked_df = with_row_number(
        durations_df, [desc("elapsed_seconds"), "run_id"], "slowness_rank"
    )
    return ranked_df.withColumn("slowness_rank", col("slowness_rank").cast("int"))
