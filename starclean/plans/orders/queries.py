"""Order warehouse jobs and reports that run on the tables in a data directory.

Jobs that persist data write to a new warehouse in the cluster's shared directory.
"""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from starclean.functions.dates import MANUAL_ENTRY_FORMATS, parse_timestamp
from starclean.functions.flags import first_matching_label
from starclean.operators.columns import LINE_NO, select_output_columns, literal_table
from starclean.operators.constraints import count_violations
from starclean.operators.profile import union_table_results, row_counts
from starclean.plans.orders import audit, inputs, load, masters, repair, reports, rules
from starclean.plans.orders.policies import ACCEPT_CORRECTIONS
from starclean.plans.orders.replay import replay_quarantine
from starclean.plans.orders.run_log import BatchSummary
from starclean.plans.orders.schema import PRIMARY_KEYS, TABLES
from starclean.runtime.parallel import run_concurrently
from starclean.runtime.scratch import materialize_large, new_scratch_path
from starclean.sources.csv_export import read_export
from starclean.sources.tables import read_for_parsing, read_table
from starclean.sources.warehouse import Warehouse

_EXPORT_COUNTS = {
    "batch_no": "bigint",
    "export_name": "string",
    "row_count": "bigint",
    "distinct_ids": "bigint",
}


def align_batch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw order time and discount, distinguishing missing columns from empty cells."""
    orders_df = read_table(spark, data_dir, "order_batches")
    return inputs.align_batches(
        orders_df, read_table(spark, data_dir, "batch_sheets")
    ).selectExpr(
        LINE_NO,
        "batch_no",
        "order_time_text",
        "date_source",
        "discount_pct",
        "discount_defaulted",
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with a validity flag and, if rejected, the first rule it fails."""
    return _read_checked_orders(spark, data_dir).selectExpr(
        LINE_NO,
        "batch_no",
        "order_id",
        "reason_code IS NULL AS is_valid",
        "reason_code",
    )


def price_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order rows with typed values, gross and net amounts, and normalized labels."""
    columns = [
        LINE_NO,
        "batch_no",
        *rules.ID_COLUMNS,
        *rules.PRICED_COLUMNS,
        *rules.OPTIONAL_COLUMNS,
    ]
    return select_output_columns(_read_priced_orders(spark, data_dir), *columns)


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows by batch and order, keeping each column's latest non-null value."""
    columns = [
        "customer_id",
        "product_id",
        *rules.PRICED_COLUMNS,
        *rules.OPTIONAL_COLUMNS,
    ]
    return select_output_columns(
        rules.collapse_versions_per_batch(_read_priced_orders(spark, data_dir), columns)
    )


def skipped_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the insert-only load skips because their order already exists."""
    return select_output_columns(
        audit.find_skipped_versions(_read_priced_orders(spark, data_dir))
    )


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each validation rule rejects per batch."""
    return select_output_columns(
        audit.compute_reject_rates(_read_checked_orders(spark, data_dir))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs referenced by orders but missing from the master data."""
    orders_df = read_table(spark, data_dir, "order_batches")
    return audit.find_orphan_keys(orders_df, *inputs.read_masters(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of fact table constraints in the raw order rows."""
    orders_df = read_table(spark, data_dir, "order_batches")
    tables = audit.prepare_source_tables(
        orders_df, *inputs.read_masters(spark, data_dir)
    )
    return count_violations(tables, audit.SOURCE_CONSTRAINTS)


def net_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly sales by customer segment and product category for the facts a load would write."""
    value_columns = [
        "customer_key",
        "product_key",
        "order_ts",
        "quantity",
        "gross_amount",
        "net_amount",
    ]
    orders_df = rules.get_first_versions(
        _read_priced_orders(spark, data_dir), value_columns
    )
    facts_df = materialize_large(rules.with_date_key(orders_df))
    customers_df, products_df = inputs.read_masters_as_dimensions(spark, data_dir)
    star = {
        "fact_sales": facts_df,
        "dim_customer": customers_df,
        "dim_product": products_df,
    }
    return select_output_columns(reports.net_sales_by_segment(star))


def create_tables_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed customers, create missing tables twice, and return each table's columns and row count."""
    warehouse = _create_warehouse(spark)
    customers_df = read_table(spark, data_dir, "customer_master")
    masters.seed_dimensions(warehouse, {"dim_customer": customers_df})
    masters.create_tables(warehouse)
    masters.create_tables(_reopen_warehouse(warehouse))
    table_summaries = {
        table: df.select(
            lit(",".join(df.columns)).alias("column_names"),
            expr("count(*) AS row_count"),
        )
        for table, df in _reopen_warehouse(warehouse).tables().items()
    }
    return union_table_results(table_summaries)


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the customer and product dimensions twice and return their stored rows."""
    warehouse = _create_warehouse(spark)
    customers_df, products_df = inputs.read_masters(spark, data_dir)
    load.initialize_warehouse(warehouse, customers_df, products_df)
    load.initialize_warehouse(warehouse, customers_df, products_df)
    dimension_dfs = []
    for entity in ("customer", "product"):
        aliases = {"key": "surrogate_key", "id": "natural_id", "name": "member_name"}
        df = warehouse.read(f"dim_{entity}").selectExpr(f"'{entity}' AS dimension", "*")
        dimension_dfs.append(
            df.withColumnsRenamed(
                {f"{entity}_{suffix}": aliases[suffix] for suffix in aliases}
            )
        )
    return DataFrame.unionByName(*dimension_dfs, allowMissingColumns=True)


def append_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving customers twice and return the dimension with an ``is_new`` flag."""
    warehouse = _create_warehouse(spark)
    customers_df = read_table(spark, data_dir, "customer_master")
    masters.seed_dimensions(warehouse, {"dim_customer": customers_df})
    is_new = col("customer_key") > masters.get_max_key(warehouse, "dim_customer")
    additions_df = read_table(spark, data_dir, "customer_additions")
    masters.append_new_members(warehouse, "dim_customer", additions_df)
    masters.append_new_members(warehouse, "dim_customer", additions_df)
    return warehouse.read("dim_customer").withColumn("is_new", is_new)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the fact table."""
    return select_output_columns(_load_warehouse(spark, data_dir).read("fact_sales"))


def incremental_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the quarantine table."""
    return _load_warehouse(spark, data_dir).read("quarantine")


def incremental_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the date dimension."""
    return _load_warehouse(spark, data_dir).read("dim_date")


def incremental_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the run log without timestamps."""
    return (
        _load_warehouse(spark, data_dir).read("run_log").drop("started_at", "ended_at")
    )


def incremental_load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and load the warehouse using only the dealer workbooks, and return the fact table."""
    order_input = inputs.read_input_from_workbooks(
        read_for_parsing(spark, data_dir, "order_workbooks")
    )
    warehouse = load.load_orders(
        _create_warehouse(spark), order_input, load.BACKFILL_OPTIONS
    )
    return select_output_columns(warehouse.read("fact_sales"))


def incremental_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same batches twice and return the run log without timestamps."""
    warehouse = load.run_load(
        spark,
        data_dir,
        _load_warehouse(spark, data_dir).location,
        load.BACKFILL_OPTIONS,
    )
    return warehouse.read("run_log").drop("started_at", "ended_at")


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the second batch and return table row counts before and after restart."""
    warehouse = _create_warehouse(spark)
    order_input = inputs.read_input_from_tables(spark, data_dir)

    def abort_on_second_batch(batch: BatchSummary) -> None:
        if batch.run_id == min(2, len(order_input.batch_sizes)):
            raise load.LoadStopped(
                f"Recovery drill: stopped before logging {batch.batch_name}"
            )

    with suppress(load.LoadStopped):
        options = load.LoadOptions(batches_per_pass=2, gate=abort_on_second_batch)
        load.load_orders(warehouse, order_input, options)
    counts_after_abort = dict(
        row_counts(_reopen_warehouse(warehouse).tables()).collect()
    )
    recovered_warehouse = load.load_orders(
        _reopen_warehouse(warehouse), order_input, load.BACKFILL_OPTIONS
    )
    counts = {
        table: df.selectExpr(
            f"{counts_after_abort[table]}L AS rows_after_stop",
            "count(*) AS rows_after_restart",
            f"count(DISTINCT {PRIMARY_KEYS[table]}) AS distinct_keys",
        )
        for table, df in recovered_warehouse.tables().items()
    }
    return union_table_results(counts)


def order_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an upsert load, where later batches can correct earlier orders."""
    options = replace(load.BACKFILL_OPTIONS, policy=ACCEPT_CORRECTIONS)
    warehouse = load.run_load(
        spark, data_dir, new_scratch_path(spark, "orders"), options
    )
    return select_output_columns(warehouse.read("fact_sales"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late-arriving customers, replay the rejected rows, and return each row's outcome."""
    warehouse = _load_warehouse(spark, data_dir)
    additions_df = read_table(spark, data_dir, "customer_additions")
    masters.append_new_members(warehouse, "dim_customer", additions_df)
    outcomes_df = replay_quarantine(warehouse).selectExpr(
        f"bigint(source_line) AS {LINE_NO}", "*"
    )
    return outcomes_df.drop("quarantine_id", "source_line")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections and return the fact table with an ``is_recovered`` flag."""
    warehouse = _load_warehouse(spark, data_dir)
    repair.repair_quarantine(warehouse, read_table(spark, data_dir, "order_repairs"))
    recovered_df = warehouse.read(repair.OUTCOMES).filter("outcome = 'recovered'")
    flags_df = recovered_df.selectExpr("order_id", "true AS is_recovered").distinct()
    facts_df = warehouse.read("fact_sales").join(flags_df, "order_id", "left")
    return select_output_columns(facts_df.fillna({"is_recovered": False}))


def parse_date_added_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered dates and report whether each required the additional formats."""
    corrections_df = read_table(spark, data_dir, "order_repairs")
    date_text = col("new_value")
    parsed_df = corrections_df.filter(
        col("column_name").isin(*inputs.ORDER_TIME_COLUMNS)
    ).withColumns(
        {
            "usual": parse_timestamp(date_text),
            "order_ts": parse_timestamp(date_text, added=MANUAL_ENTRY_FORMATS),
        }
    )
    format_conditions = {
        "default": "usual IS NOT NULL",
        "added": "order_ts IS NOT NULL",
        "none": "true",
    }
    return parsed_df.select(
        LINE_NO, "order_ts", first_matching_label(format_conditions).alias("read_by")
    )


def batch_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches one at a time and report each batch's duration from the run log."""
    warehouse = load.run_load(spark, data_dir, new_scratch_path(spark, "orders"))
    return select_output_columns(reports.load_times(warehouse.tables()))


def publish_audit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch per run, counting rows and distinct IDs in both audit exports after each run."""
    location = new_scratch_path(spark, "orders")
    order_input = inputs.read_input_from_tables(spark, data_dir)
    paths = {table: new_scratch_path(spark, table) for table in load.AUDIT_TABLES}

    def count_exported_rows(table: str, path: str) -> tuple[int, int]:
        export_df = read_export(spark, path, TABLES[table])
        return export_df.select(count("*"), count_distinct(PRIMARY_KEYS[table])).first()

    counts = []
    for batch_no, size in sorted(order_input.batch_sizes.items()):
        batch_input = replace(order_input, batch_sizes={batch_no: size})
        load.load_orders(
            Warehouse(spark, location),
            batch_input,
            load.LoadOptions(export_paths=paths),
        )
        counts_by_table = run_concurrently(spark, count_exported_rows, paths)
        counts += [(batch_no, table, *counts_by_table[table]) for table in paths]
    return literal_table(spark, _EXPORT_COUNTS, counts)


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = reports.WAREHOUSE_OVERVIEW_SQL
) -> DataFrame:
    """Load all batches, reopen the warehouse, and run a SQL statement against its tables."""
    return select_output_columns(
        _reopen_warehouse(_load_warehouse(spark, data_dir)).sql(statement)
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, then check the stored keys and reconcile the tables with the run log."""
    return audit.check_warehouse_integrity(
        _reopen_warehouse(_load_warehouse(spark, data_dir)).tables()
    )


def _read_checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned_df = inputs.read_aligned_orders(spark, data_dir)
    return rules.check_orders(
        aligned_df, *inputs.read_masters_as_dimensions(spark, data_dir)
    )


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df, _ = rules.split_valid_and_rejected(_read_checked_orders(spark, data_dir))
    return rules.price_orders(valid_df)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "orders"))


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.location)


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return load.run_load(
        spark, data_dir, new_scratch_path(spark, "orders"), load.BACKFILL_OPTIONS
    )
