"""The command line: one command per job.

The exit status is 0 on success, 1 if a job refused its data and 2 if it was asked for wrongly.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starclean.catalog import QUERIES
from starclean.operators import profile
from starclean.operators.constraints import ConstraintError, count_violations
from starclean.plans.orders import audit, inputs, load, masters
from starclean.plans.orders import repair as repairs
from starclean.plans.orders.policies import ACCEPT_CORRECTIONS, INSERT_ONLY
from starclean.plans.orders.replay import replay_quarantine
from starclean.plans.orders.reports import load_times, net_sales_by_segment
from starclean.plans.products import conform
from starclean.plans.profiling.overview import profile_source
from starclean.plans.shop import star as shop
from starclean.plans.store import history
from starclean.plans.store import reports as store_reports
from starclean.plans.store import star as store
from starclean.plans.transactions.job import run_cleaning
from starclean.runtime.scratch import materialize
from starclean.runtime.session import start_session
from starclean.sources import maintenance
from starclean.sources.csv_export import export_csv
from starclean.sources.inputs import read_input
from starclean.sources.tables import (
    FEED_SCHEMAS,
    ORDER_BATCHES,
    RAW_SCHEMAS,
    WrongSource,
    read_table,
)
from starclean.sources.warehouse import Warehouse, WrongWarehouse
from starclean.streaming import arrivals
from starclean.streaming import orders as order_streams
from starclean.streaming.store_logs import (
    FIRST_SALES,
    ingest_csv_files,
    keep_first_sales,
)
from starclean.streaming.transactions import monitor_lateness

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

REFRESHES = {"shop": shop.run_refresh, "store": store.run_refresh}
# Each report with the tables that a warehouse must have to answer it.
REPORTS = {
    "row-counts": (profile.row_counts, []),
    "top-spenders": (shop.top_spenders, ["dim_customer"]),
    "top-branch-products": (store_reports.top_branch_products, ["dim_location"]),
    "sales-by-month": (store_reports.sales_by_month, ["dim_location"]),
    "sales-detail": (store_reports.sales_in_detail, ["dim_location"]),
    "sales-by-segment": (net_sales_by_segment, ["dim_customer", "dim_date"]),
    "sales-as-of": (history.sales_as_of, ["dim_location", history.HISTORY]),
    "load-times": (load_times, ["run_log"]),
}
# The streams over Parquet files, each with the feed whose columns the files have.
ROW_STREAMS = {
    "first-sales": ("store", keep_first_sales),
    "lateness": ("web", monitor_lateness),
}
MAX_DISPLAY_ROWS = 100


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the shop or store star in full, unless the new one breaks a constraint."""
    attempt = REFRESHES[args.star](spark, args.source, args.warehouse)
    if not attempt.published:
        raise ConstraintError(attempt.violations)
    _show(profile.row_counts(_open(spark, args.warehouse).tables()))


def store_history(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the history of the stores' names, beside the store star."""
    history.run_history(spark, args.source, args.warehouse)
    _show(
        _open(spark, args.warehouse)
        .read(history.HISTORY)
        .orderBy("store_code", "version_no")
    )


def conform_products(spark: SparkSession, args: Arguments) -> None:
    """Store one product dimension for three stored stars, and report sales across them."""
    stars = {
        name: _open(spark, getattr(args, name)).tables()
        for name in conform.STAR_COLUMNS
    }
    shared = Warehouse(spark, args.warehouse)
    conform.conform_products(stars, shared)
    _export_or_show(
        conform.aggregate_product_sales(stars, shared.tables()), args.export
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean online transactions, and export them and a quality report as CSV."""
    _show(run_cleaning(spark, args.source, args.output))


def describe(spark: SparkSession, args: Arguments) -> None:
    """Profile a raw source: its first rows, its columns, its numbers and its repeated rows."""
    rows = read_input(spark, args.source, FEED_SCHEMAS[args.kind])
    for title, findings in profile_source(rows).items():
        print(title)
        _show(findings)


def check_orders(spark: SparkSession, args: Arguments) -> None:
    """Count how often raw order rows break the constraints of a fact table, before a load."""
    orders = read_table(spark, args.source, "order_batches")
    tables = audit.prepare_source_tables(
        orders, *inputs.read_masters(spark, args.source)
    )
    _report_constraint_checks(count_violations(tables, audit.SOURCE_CONSTRAINTS))


def load_orders(spark: SparkSession, args: Arguments) -> None:
    """Load order batches into a warehouse, or finish a load that was stopped."""
    job = load.run_workbook_load if args.workbooks else load.run_load
    warehouse = job(spark, args.source, args.warehouse, _build_load_options(args))
    _show(warehouse.read("run_log").orderBy("run_id", ascending=False))


def replay(spark: SparkSession, args: Arguments) -> None:
    """Add late customers, then load the quarantined orders that have become valid."""
    warehouse = _open(spark, args.warehouse)
    if args.customers:
        additions = read_input(spark, args.customers, RAW_SCHEMAS["customer_additions"])
        masters.append_new_members(warehouse, "dim_customer", additions)
    _show(profile.value_counts(replay_quarantine(warehouse), "outcome"))


def repair(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to quarantined orders, and load those that then pass."""
    warehouse = _open(spark, args.warehouse)
    corrections = read_input(spark, args.source, RAW_SCHEMAS["order_repairs"])
    repairs.repair_quarantine(warehouse, corrections)
    _show(profile.value_counts(warehouse.read(repairs.OUTCOMES), "outcome"))
    _show(profile.value_counts(warehouse.read(repairs.IGNORED), "why"))


def verify(spark: SparkSession, args: Arguments) -> None:
    """Check an order warehouse's keys, and reconcile its tables with its run log."""
    _report_constraint_checks(
        audit.check_warehouse_integrity(_open(spark, args.warehouse).tables())
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a warehouse's small folders, and print those that are no longer in use."""
    warehouse = _open(spark, args.warehouse)
    merged = maintenance.compact(warehouse, keys={FIRST_SALES: "sale_id"})
    log.info("Folders merged per table: %s", merged)
    for location in maintenance.list_unreferenced_folders(warehouse):
        print(location)


def report(spark: SparkSession, args: Arguments) -> None:
    """Answer a ready-made report from a stored warehouse alone."""
    tables = _open(spark, args.warehouse).tables()
    answer, dimensions = REPORTS[args.report]
    for name in dimensions:
        if name not in tables:
            raise WrongWarehouse(
                f"{args.warehouse} has no table '{name}' for this report"
            )
    _export_or_show(answer(tables), args.export)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Answer Spark SQL over the tables of a stored warehouse."""
    _export_or_show(_open(spark, args.warehouse).sql(args.statement), args.export)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made cleaning step, audit or report over a folder of raw tables."""
    _export_or_show(QUERIES[args.name](spark, args.source), args.export)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Keep staged store records, first sales or daily lateness current as files land."""
    if args.stream == "store-csv":
        files = arrivals.watch_csv_files(spark, args.landing, args.files_per_trigger)
        sink = ingest_csv_files(files, args.warehouse)
    else:
        feed, job = ROW_STREAMS[args.stream]
        schema = FEED_SCHEMAS[feed]
        rows = arrivals.watch_parquet(
            spark, args.landing, schema, args.files_per_trigger
        )
        sink = job(rows, args.warehouse)
    arrivals.run_stream(sink, args.every)


def watch_orders(spark: SparkSession, args: Arguments) -> None:
    """Load order batches as they land, or only keep their daily sales totals current."""
    if args.markers or args.batches_per_trigger:
        limit = args.batches_per_trigger
        feed = arrivals.watch_marked_batches(spark, args.landing, ORDER_BATCHES, limit)
    else:
        feed = arrivals.watch_batches(spark, args.landing, ORDER_BATCHES)
    sheets = read_table(spark, args.masters, "batch_sheets")
    if args.daily_sales:
        dimensions = inputs.read_masters_as_dimensions(spark, args.masters)
        sink = order_streams.track_daily_sales(
            feed, sheets, *dimensions, args.warehouse
        )
    else:
        lists = inputs.read_masters(spark, args.masters)
        options = _build_load_options(args)
        sink = order_streams.load_order_stream(
            feed, sheets, *lists, args.warehouse, options
        )
    arrivals.run_stream(sink, args.every)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each sets ``run`` to its function."""
    parser = argparse.ArgumentParser(prog="starclean", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **choices: Sequence[str]) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for argument, values in choices.items():
            sub.add_argument(argument, choices=values)
        return sub

    _add_warehouse_args(_add_source_args(command(refresh, star=list(REFRESHES))))
    _add_warehouse_args(_add_source_args(command(store_history)))
    sub = command(conform_products)
    for star in conform.STAR_COLUMNS:
        sub.add_argument(star, help=f"location of the stored {star} star")
    _add_export_args(_add_warehouse_args(sub))
    _add_source_args(command(clean)).add_argument(
        "output", help="folder for the two CSV exports"
    )
    _add_source_args(command(describe, kind=list(FEED_SCHEMAS)))

    command(check_orders).add_argument(
        "source", help="folder with the order and master tables"
    )
    sub = command(load_orders)
    sub.add_argument(
        "source", help="folder with the order and master tables, or with workbooks"
    )
    sub.add_argument(
        "--workbooks", action="store_true", help="the source holds XLSX files"
    )
    _add_load_args(_add_warehouse_args(sub))

    sub = _add_warehouse_args(command(replay))
    sub.add_argument("--customers", help="late customer records, as Parquet or CSV")
    _add_warehouse_args(_add_source_args(command(repair)))
    _add_warehouse_args(command(verify))
    _add_warehouse_args(command(compact))
    _add_export_args(_add_warehouse_args(command(report, report=list(REPORTS))))
    _add_export_args(_add_warehouse_args(command(sql))).add_argument("statement")

    sub = _add_export_args(command(query))
    sub.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="one of those below"
    )
    sub.add_argument(
        "source", help="folder with a Parquet file or folder for each raw table"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {QUERIES[name].__doc__.splitlines()[0]}" for name in QUERIES
    )

    sub = _add_landing_args(command(watch, stream=["store-csv", *ROW_STREAMS]))
    sub.add_argument(
        "--files-per-trigger", type=int, help="the most files to take in at once"
    )
    sub = _add_load_args(_add_landing_args(command(watch_orders)))
    sub.add_argument("masters", help="folder with batch_sheets and both master tables")
    sub.add_argument(
        "--markers", action="store_true", help="a .ready file names each batch folder"
    )
    sub.add_argument(
        "--batches-per-trigger", type=int, help="the most markers to take in at once"
    )
    sub.add_argument(
        "--daily-sales", action="store_true", help="keep totals instead of a star"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starclean").setLevel(logging.INFO)
    try:
        args.run(spark or start_session(), args)
    except (ConstraintError, load.LoadStopped) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    except (
        FileNotFoundError,
        WrongSource,
        WrongWarehouse,
        AnalysisException,
    ) as mistake:
        print(mistake, file=sys.stderr)
        return 2
    return 0


def _add_source_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "source", help="a Parquet table, a CSV file or a folder of CSV files"
    )
    return sub


def _add_warehouse_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument("warehouse", help="location of the stored tables")
    return sub


def _add_export_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--export", metavar="FOLDER", help="write all rows as CSV instead of showing"
    )
    return sub


def _add_landing_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument("landing", help="folder in which files arrive")
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    return _add_warehouse_args(sub)


def _add_load_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--corrections", action="store_true", help="newer versions replace orders"
    )
    sub.add_argument(
        "--max-reject-pct", type=float, help="stop at a batch with more rejects"
    )
    sub.add_argument(
        "--batches-per-pass",
        type=int,
        default=load.DEFAULT_OPTIONS.batches_per_pass,
        help="batches worked out together before each is committed (default: %(default)s)",
    )
    return sub


def _build_load_options(args: Arguments) -> load.LoadOptions:
    return load.LoadOptions(
        policy=ACCEPT_CORRECTIONS if args.corrections else INSERT_ONLY,
        batches_per_pass=args.batches_per_pass,
        gate=(
            None
            if args.max_reject_pct is None
            else load.reject_rate_gate(args.max_reject_pct)
        ),
    )


def _open(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not warehouse.table_names():
        raise FileNotFoundError(f"No warehouse at {location}")
    return warehouse


def _export_or_show(rows: DataFrame, export: str | None) -> None:
    if export:
        print(export_csv(rows, export))
    else:
        _show(rows)


def _report_constraint_checks(constraint_counts: DataFrame) -> None:
    checks = materialize(constraint_counts)
    _show(checks.orderBy("constraint_name"))
    if broken := dict(checks.filter("NOT passed").drop("passed").collect()):
        raise ConstraintError(broken)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
