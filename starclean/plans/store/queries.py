"""Store jobs and reports over the ``store_logs`` table in a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from starclean.functions.dates import parse_date
from starclean.functions.text import UNKNOWN, tidy_text
from starclean.operators.columns import LINE_NO, select_output_columns, literal_table
from starclean.operators.constraints import count_violations
from starclean.operators.dedup import COPIES_COL, deduplicate_by_key
from starclean.operators.numbering import with_row_number
from starclean.operators.profile import row_counts
from starclean.plans.refresh import RefreshResult, StarSchema, publish
from starclean.plans.store import audit, cleaning, history, reports, star
from starclean.runtime.scratch import materialize_large, new_scratch_path
from starclean.sources.csv_text import with_line_numbers
from starclean.sources.inputs import read_feed_records
from starclean.sources.tables import STORE_LOGS, read_for_parsing, read_table
from starclean.sources.warehouse import Warehouse

_ATTEMPT = {
    "attempt": "int",
    "candidate_facts": "bigint",
    "violating_facts": "bigint",
    "published": "boolean",
    "stored_facts": "bigint",
    "stored_total": "decimal(38,2)",
}


def dedup_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw line for each sale id, unchanged, with the line count for that id."""
    return deduplicate_by_key(_read_logs(spark, data_dir), "sale_id").selectExpr(
        *STORE_LOGS, COPIES_COL
    )


def sort_store_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers, ordered by raw category and product with nulls last."""
    columns = ["category", "product_name", LINE_NO]
    lines = _read_logs(spark, data_dir).select(*columns)
    numbered = with_row_number(
        lines, [asc_nulls_last(name) for name in columns], "sort_position"
    )
    return numbered.select("sort_position", *columns)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and case in the descriptive columns. A missing region becomes empty."""
    columns = ["branch", "province", "region", "product_name", "category"]
    normalized = {
        name: tidy_text(col(name), "" if name == "region" else UNKNOWN)
        for name in columns
    }
    logs = read_for_parsing(spark, data_dir, "store_logs")
    return logs.select(LINE_NO, *columns).withColumns(normalized)


def parse_date_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's sale date as day-first. Unparseable values become null."""
    sale_date = parse_date(col("sale_date"), day_first=True).alias("sale_date")
    return read_for_parsing(spark, data_dir, "store_logs").select(LINE_NO, sale_date)


def propagate_store_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's own region and its assigned region, the first one its store reported."""
    deduplicated = cleaning.deduplicate_logs(
        _read_logs(spark, data_dir), "store_code", "region"
    )
    lines = materialize_large(deduplicated.drop("sale_id", COPIES_COL))
    with_own_region = lines.withColumn(
        "own_region", tidy_text(col("region"), default="")
    )
    filled = cleaning.with_store_region(with_own_region, lines)
    return filled.select(LINE_NO, "store_code", "own_region", "region")


def store_logs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales, deduplicated, typed and normalized."""
    return select_output_columns(
        cleaning.clean_logs(_read_logs(spark, data_dir)), *STORE_LOGS
    )


def store_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row per store code."""
    return star.dim_location(
        _read_flagged_lines(
            spark, data_dir, "store_code", "branch", "province", "region"
        )
    )


def store_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with keys from ``PROD-001`` ordered by category and name."""
    return star.dim_product(
        _read_flagged_lines(spark, data_dir, "product_name", "category")
    )


def store_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day that has a sale."""
    return star.dim_date(_read_flagged_lines(spark, data_dir))


def store_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema in a new warehouse and return its facts with a ``published`` flag."""
    return _refresh_and_get_facts(_read_logs(spark, data_dir))


def store_star_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same refresh as ``store_star_refresh`` on the CSV exports, combined in arrival order."""
    return _refresh_and_get_facts(
        with_line_numbers(read_feed_records(spark, data_dir, "store"))
    )


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one warehouse three times and report what is stored after each attempt.

    The second attempt keeps lines with an invalid quantity or price. When it is rejected, the star
    schema from the first attempt remains readable.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "store-star"))
    attempts = []
    for attempt, drop_for in enumerate(
        [cleaning.DEFECT_CONDITIONS, ["bad_date"], cleaning.DEFECT_CONDITIONS], 1
    ):
        staged = star.stage_sales(_read_logs(spark, data_dir))
        result = publish(warehouse, star.prepare_refresh(staged, drop_for))
        metrics = (
            *_count_facts(result),
            result.published,
            *_get_stored_totals(warehouse),
        )
        attempts.append((attempt, *metrics))
    return select_output_columns(literal_table(spark, _ATTEMPT, attempts))


def store_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's name history, with the validity period of each name."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "store-history"))
    history.refresh_history(_read_logs(spark, data_dir), warehouse)
    return warehouse.read(history.HISTORY)


def store_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its store's name as of the sale date and the store's current name."""
    staged = star.stage_sales(_read_logs(spark, data_dir))
    tables = star.build_star(staged)
    branch_history = history.build_branch_history(staged, tables["dim_location"])
    return select_output_columns(
        history.sales_as_of({**tables, history.HISTORY: branch_history})
    )


def store_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint when only lines with an invalid date are dropped."""
    unfiltered = star.build_star(
        star.stage_sales(_read_logs(spark, data_dir)), drop_for=["bad_date"]
    )
    return count_violations(unfiltered, star.CONSTRAINTS)


def store_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one row per sale with its date, product and store."""
    return select_output_columns(reports.sales_in_detail(_build_star(spark, data_dir)))


def store_star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the star schema."""
    return row_counts(_build_star(spark, data_dir))


def store_top_branch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branch and product pairs by revenue."""
    return select_output_columns(
        reports.top_branch_products(_build_star(spark, data_dir))
    )


def store_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by region and category."""
    return select_output_columns(reports.sales_by_month(_build_star(spark, data_dir)))


def store_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's lines by outcome: kept, or the reason they were dropped."""
    return audit.compute_row_funnel(_read_logs(spark, data_dir))


def store_hidden_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales dropped because their first line is invalid, although a later duplicate is valid."""
    return select_output_columns(
        audit.find_dropped_corrections(_read_logs(spark, data_dir))
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and products with conflicting attribute values."""
    return audit.find_dimension_conflicts(_read_logs(spark, data_dir))


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_logs")


def _read_flagged_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    deduplicated = cleaning.deduplicate_logs(
        _read_logs(spark, data_dir), *cleaning.VALIDATED_COLUMNS, *columns
    )
    return cleaning.flag_valid_sales(deduplicated)


def _build_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return star.build_star(star.stage_sales(_read_logs(spark, data_dir)))


def _refresh_and_get_facts(logs: DataFrame) -> DataFrame:
    spark = logs.sparkSession
    warehouse = Warehouse(spark, new_scratch_path(spark, "store-star"))
    result = star.refresh_star(logs, warehouse)
    facts = (
        warehouse.read("fact_sales") if result.published else result.star["fact_sales"]
    )
    return select_output_columns(facts.withColumn("published", lit(result.published)))


def _count_facts(result: RefreshResult) -> tuple[int, int]:
    """Return a refresh's total fact count and the number of facts that violate any rule."""
    is_valid = " AND ".join(star.FACT_RULES.values())
    counts = result.star["fact_sales"].selectExpr(
        "count(*)", f"count_if(NOT ({is_valid}))"
    )
    return tuple(counts.first())


def _get_stored_totals(warehouse: Warehouse) -> tuple[int, Decimal]:
    """Return the number of stored facts and their total amount."""
    if not warehouse.table_names():
        return 0, Decimal(0)
    facts = warehouse.read("fact_sales")
    return tuple(facts.selectExpr("count(*)", "coalesce(sum(total_amount), 0)").first())
