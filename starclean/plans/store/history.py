"""Store name history (SCD Type 2). The location dimension keeps only each store's first name.

Sales are aggregated to one row per store and day before any window function runs. This limits skew:
even for a store with a third of all sales, a window partition holds at most one row per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from starclean.functions.text import UNKNOWN
from starclean.operators.columns import LINE_NO
from starclean.operators.dedup import COPIES_COL, drop_copies
from starclean.operators.lookup import lookup_all, lookup_matching
from starclean.plans.refresh import StarSchema
from starclean.plans.store.cleaning import flag_valid_sales, with_normalized_text
from starclean.plans.store.star import dim_location, stage_sales
from starclean.runtime.scratch import materialize
from starclean.sources.inputs import read_input
from starclean.sources.tables import STORE_LOGS
from starclean.sources.warehouse import Warehouse

HISTORY = "dim_location_history"


def build_branch_history(
    staged: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Build one row per store and ``branch`` version, from ``valid_from`` up to ``valid_to``.

    A store's validity periods cover all its sales without overlap. A store that never kept a name
    for two consecutive trading days gets a single version, with its name from the location
    dimension. Pass that dimension as ``locations`` if it is already built from the same lines.
    """
    lines = flag_valid_sales(staged).filter("store_code IS NOT NULL")
    if locations is None:
        locations = dim_location(lines)
    sales = lines.filter("is_sale").select(LINE_NO, "store_code", "sale_date", "branch")
    first_sale_dates = sales.groupBy("store_code").agg(
        F.min("sale_date").alias("opened")
    )
    stores = locations.join(first_sale_dates, "store_code").withColumnRenamed(
        "branch", "first_branch"
    )
    window = Window.partitionBy("store_code").orderBy("sale_date")
    periods = stores.join(
        _detect_name_changes(sales), "store_code", "left"
    ).withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": lead("sale_date").over(window),
        }
    )
    return periods.selectExpr(
        "store_code",
        "version_no",
        "coalesce(branch, first_branch) AS branch",
        "province",
        "region",
        "IF(version_no = 1, opened, sale_date) AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _detect_name_changes(sales: DataFrame) -> DataFrame:
    """Return the first day of each run of trading days on which a store had the same name.

    Each day takes its most frequent name. A day that matches neither the previous nor the next
    trading day is treated as misdated sales rather than a name change.
    """
    name_counts = (
        drop_copies(with_normalized_text(sales, "branch"))
        .filter(col("branch") != UNKNOWN)
        .withColumn("standing", struct(-col(COPIES_COL), LINE_NO))
    )
    most_frequent_name = expr("min_by(branch, standing) AS branch")
    daily_names = name_counts.groupBy("store_code", "sale_date").agg(most_frequent_name)
    window = Window.partitionBy("store_code").orderBy("sale_date")
    name = col("branch")
    prev_name = lag(name).over(window)
    next_name = lead(name).over(window)
    stable_names = daily_names.withColumn(
        "keep", (name == prev_name) | (name == next_name)
    ).filter("keep")
    return (
        stable_names.withColumn("keep", ~name.eqNullSafe(prev_name))
        .filter("keep")
        .drop("keep")
    )


def refresh_history(logs: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the history from raw logs and store it as a separate table alongside the star schema."""
    warehouse.replace({HISTORY: build_branch_history(stage_sales(logs))})


def run_history(spark: SparkSession, source: str, warehouse: str) -> None:
    """Read a Parquet table or CSV files from ``source`` and refresh the history table."""
    refresh_history(read_input(spark, source, STORE_LOGS), Warehouse(spark, warehouse))


def sales_as_of(star: StarSchema) -> DataFrame:
    """Return each fact with its store's name as of the sale date and the store's current name.

    This is a point-in-time join against the store's few validity periods. That table grows with
    stores and name changes, not with days or sales, so the facts are not shuffled as long as it can
    be broadcast.
    """
    facts = star["fact_sales"]
    history = materialize(star[HISTORY])
    calendar = star["dim_date"].selectExpr("date_id", "full_date AS sale_date")
    current_names = history.filter("is_current").selectExpr(
        "store_code", "branch AS current_branch"
    )
    periods = materialize(
        history.drop("province", "region").join(current_names, "store_code")
    )
    dated_facts = lookup_all(facts, {("date_id",): calendar}, spread_by="sale_id")
    in_period = expr("valid_from <= sale_date AND (is_current OR sale_date < valid_to)")
    return lookup_matching(
        dated_facts, periods, ["store_code"], in_period, spread_by="sale_id"
    ).select(
        *"sale_id store_code sale_date version_no branch current_branch total_amount".split()
    )
