"""Test that streaming results match batch results regardless of file arrival order or restarts."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starclean.plans.orders import expected_sql as orders_sql
from starclean.plans.orders import inputs
from starclean.sources.tables import (
    ORDER_BATCHES,
    STORE_LOGS,
    WEB_TRANSACTIONS,
    read_table,
)
from starclean.sources.warehouse import Warehouse
from starclean.streaming import expected_sql, orders, store_logs, transactions
from starclean.streaming.arrivals import (
    run_stream,
    watch_batches,
    watch_csv_files,
    watch_marked_batches,
    watch_parquet,
)
from tests.awkward import make_edge_case_tables, make_csv_bytes
from tests.support import assert_frame_matches_sql, write_rows, write_tables

TABLES = make_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("streams"), **TABLES)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def land(landing):
    """Return a function that writes one Parquet landing file per call, with increasing mtimes."""
    mtimes = count(1_700_000_000)

    def write_file(schema, rows):
        mtime = next(mtimes)
        write_rows(landing / f"{mtime}.parquet", schema, rows)
        os.utime(landing / f"{mtime}.parquet", (mtime, mtime))

    return write_file


def crash_after_next_commit(sink):
    """Run the stream and fail it after the warehouse commit but before the checkpoint commit."""
    original_commit = Warehouse.commit

    def commit_and_crash(self, **changes):
        original_commit(self, **changes)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream(sink)


def test_csv_files_are_ingested_exactly_once(spark, source, landing, location):
    files = [file for file in TABLES["csv_exports"] if file["feed"] == "store"]
    for age_in_months, file in enumerate(files):
        path = landing / f"store_{file['file_id']}.csv"
        path.write_bytes(file["content"])
        mtime = 1_700_000_000 - 30 * 86_400 * age_in_months
        os.utime(path, (mtime, mtime))
        run_stream(
            store_logs.ingest_csv_files(watch_csv_files(spark, str(landing)), location)
        )
    staged_df = store_logs.read_staged_records(spark, location)
    assert_frame_matches_sql(staged_df, source, expected_sql.STREAM_CSV_INGEST)


def test_late_arriving_earlier_record_replaces_stored_duplicate(
    spark, source, landing, land, location
):
    def build_sink():
        logs_df = watch_parquet(spark, str(landing), STORE_LOGS, files_per_trigger=1)
        return store_logs.keep_first_sales(logs_df, location)

    land(STORE_LOGS, TABLES["store_logs"][0::3])
    run_stream(build_sink())
    land(STORE_LOGS, TABLES["store_logs"][1::3])
    land(STORE_LOGS, TABLES["store_logs"][2::3])
    crash_after_next_commit(build_sink())
    run_stream(build_sink())
    stored_df = Warehouse(spark, location).read(store_logs.FIRST_SALES)
    assert_frame_matches_sql(stored_df, source, expected_sql.STREAM_DEDUP_SALES)


def test_lateness_monitor_does_not_double_count_after_restart(
    spark, source, landing, land, location
):
    def build_sink():
        transactions_df = watch_parquet(
            spark, str(landing), WEB_TRANSACTIONS, files_per_trigger=1
        )
        return transactions.monitor_lateness(transactions_df, location)

    land(WEB_TRANSACTIONS, TABLES["web_transactions"][0::2])
    land(WEB_TRANSACTIONS, TABLES["web_transactions"][1::2])
    crash_after_next_commit(build_sink())
    run_stream(build_sink())
    stored_df = Warehouse(spark, location).read(transactions.LATENESS_BY_DAY)
    assert_frame_matches_sql(stored_df, source, expected_sql.STREAM_LATENESS_BY_DAY)


def land_batches(land, *batch_numbers):
    for batch_no in batch_numbers:
        land(
            ORDER_BATCHES,
            [row for row in TABLES["order_batches"] if row["batch_no"] == batch_no],
        )


def open_order_feed(spark, source, landing):
    feed = watch_batches(spark, str(landing), ORDER_BATCHES)
    return feed, read_table(spark, source, "batch_sheets")


def test_streaming_order_load_matches_batch_load(
    spark, source, landing, land, location
):
    def build_sink():
        feed_args = open_order_feed(spark, source, landing)
        return orders.load_order_stream(
            *feed_args, *inputs.read_masters(spark, source), location
        )

    land_batches(land, 2)
    run_stream(build_sink())
    land_batches(land, 3, 10)
    crash_after_next_commit(build_sink())
    assert Warehouse(spark, location).read("run_log").count() == 2
    land_batches(land, 11)
    run_stream(build_sink())
    tables = Warehouse(spark, location).tables()
    assert_frame_matches_sql(
        tables["fact_sales"], source, expected_sql.INCREMENTAL_LOAD_STREAM
    )
    assert_frame_matches_sql(
        tables["dim_date"], source, orders_sql.INCREMENTAL_DIM_DATE
    )
    assert_frame_matches_sql(
        tables["quarantine"], source, orders_sql.INCREMENTAL_QUARANTINE
    )
    logged_batches = [row.batch_name for row in sorted(tables["run_log"].collect())]
    assert logged_batches == [f"orders_batch_{batch_no}" for batch_no in (2, 3, 10, 11)]


def test_daily_sales_do_not_double_count_orders_after_restart(
    spark, source, landing, land, location
):
    def build_sink():
        feed_args = open_order_feed(spark, source, landing)
        return orders.track_daily_sales(
            *feed_args, *inputs.read_masters_as_dimensions(spark, source), location
        )

    land_batches(land, 2)
    crash_after_next_commit(build_sink())
    land_batches(land, 3, 10)
    run_stream(build_sink())
    land_batches(land, 11)
    run_stream(build_sink())
    stored_df = Warehouse(spark, location).read(orders.DAILY_SALES)
    assert_frame_matches_sql(stored_df, source, expected_sql.STREAM_DAILY_NET_SALES)


def test_trigger_limit_does_not_split_multi_file_batch(
    spark, source, landing, location
):
    def run_both_streams():
        feed = watch_marked_batches(
            spark, str(landing), ORDER_BATCHES, batches_per_trigger=1
        )
        feed_args = feed, read_table(spark, source, "batch_sheets")
        masters = inputs.read_masters(spark, source)
        dimensions = inputs.read_masters_as_dimensions(spark, source)
        run_stream(orders.load_order_stream(*feed_args, *masters, location))
        run_stream(orders.track_daily_sales(*feed_args, *dimensions, location))

    for batch_no in (2, 3, 10, 11):
        rows = [row for row in TABLES["order_batches"] if row["batch_no"] == batch_no]
        write_rows(
            landing / f"batch {batch_no}" / "a.parquet", ORDER_BATCHES, rows[::2]
        )
        if batch_no == 3:
            run_both_streams()
        write_rows(
            landing / f"batch {batch_no}" / "b.parquet", ORDER_BATCHES, rows[1::2]
        )
        (landing / f"{batch_no}.ready").write_text(f"batch {batch_no}\n")
        os.utime(landing / f"{batch_no}.ready", (1_700_000_000 + batch_no,) * 2)
    run_both_streams()
    tables = Warehouse(spark, location).tables()
    assert_frame_matches_sql(
        tables["fact_sales"], source, expected_sql.INCREMENTAL_LOAD_STREAM
    )
    assert_frame_matches_sql(
        tables["quarantine"], source, orders_sql.INCREMENTAL_QUARANTINE
    )
    assert_frame_matches_sql(
        tables["daily_sales"], source, expected_sql.STREAM_DAILY_NET_SALES
    )
    assert tables["run_log"].count() == 4


def test_csv_ingest_assigns_unique_keys_and_rejects_invalid_headers(
    spark, landing, location
):
    for name in (
        "store_2025_01.csv",
        "store_2026_01.csv",
        "store_1.csv",
        "copy [1].CSV",
    ):
        (landing / name).write_bytes(make_csv_bytes("store", [{"sale_id": name}]))
    (landing / "store_2.csv").write_bytes(make_csv_bytes("shop", [{"order_id": "A"}]))
    run_stream(
        store_logs.ingest_csv_files(watch_csv_files(spark, str(landing)), location)
    )
    staged_rows = store_logs.read_staged_records(spark, location).collect()
    sale_id_by_key = {(row.file_id, row.record_no): row.sale_id for row in staged_rows}
    assert (
        len(staged_rows) == len(sale_id_by_key) == 4
        and sale_id_by_key[1, 1] == "store_1.csv"
    )
    [rejected] = Warehouse(spark, location).read(store_logs.REFUSED).collect()
    assert (
        rejected.file.endswith("store_2.csv") and "sale_id" in rejected.absent_columns
    )
