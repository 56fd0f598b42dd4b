"""Test the incremental load with reruns, aborted runs, corrections and replays."""

import time
from itertools import pairwise

import pytest

from starclean.operators.constraints import ConstraintError
from starclean.plans.orders import expected_sql, load, masters, repair, staging
from starclean.plans.orders.audit import check_warehouse_integrity
from starclean.plans.orders.policies import ACCEPT_CORRECTIONS, INSERT_ONLY
from starclean.plans.orders.replay import replay_quarantine
from starclean.plans.orders.reports import load_times, net_sales_by_segment
from starclean.plans.orders.schema import PRIMARY_KEYS, TABLES
from starclean.sources.csv_export import read_export
from starclean.sources.maintenance import compact
from starclean.sources.tables import RAW_SCHEMAS, WrongSource, read_table
from starclean.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_frame_matches_sql,
    get_explain_output,
    rows_of,
    table,
    write_tables,
)

EXPECTED_SQL = {
    "fact_sales": expected_sql.INCREMENTAL_LOAD,
    "dim_date": expected_sql.INCREMENTAL_DIM_DATE,
    "quarantine": expected_sql.INCREMENTAL_QUARANTINE,
    "run_log": expected_sql.INCREMENTAL_RUN_LOG,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("orders"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


def assert_warehouse_matches_sql(warehouse, source, **overrides):
    for name, sql in {**EXPECTED_SQL, **overrides}.items():
        stored_df = warehouse.read(name).drop("started_at", "ended_at")
        assert_frame_matches_sql(stored_df, source, sql)


def get_failed_checks(warehouse):
    checks_df = check_warehouse_integrity(warehouse.tables())
    return dict(checks_df.filter("NOT passed").drop("passed").collect())


def order(line_no, batch_no, order_id, **overrides):
    defaults = {
        "customer_id": "K1",
        "product_id": "P1",
        "order_date": "2026-01-01",
        "quantity": "1",
    }
    identifiers = {"line_no": line_no, "batch_no": batch_no, "order_id": order_id}
    return {
        **identifiers,
        **defaults,
        "unit_price": "10",
        "discount_pct": "0",
        **overrides,
    }


def write_small_source(directory, orders, **extra_tables):
    return write_tables(
        directory,
        order_batches=orders,
        customer_master=[{"line_no": 1, "customer_id": "K1"}],
        product_master=[{"line_no": 1, "product_id": "P1"}],
        **extra_tables,
    )


def test_one_batch_per_pass_without_broadcasts(spark, source, location, as_if_large):
    warehouse = load.run_load(
        spark, source, location, load.LoadOptions(batches_per_pass=1)
    )
    assert_warehouse_matches_sql(warehouse, source)
    report_df = net_sales_by_segment(Warehouse(spark, location).tables())
    assert_frame_matches_sql(report_df, source, expected_sql.NET_SALES_BY_SEGMENT)


def test_rerun_appends_only_audit_rows_and_exports_both_runs(spark, source, location):
    first = load.run_load(spark, source, location, load.BACKFILL_OPTIONS)
    second = load.run_load(spark, source, location, load.BACKFILL_OPTIONS)
    for name in ("dim_customer", "dim_product", "dim_date", "fact_sales"):
        assert second.folders(name) == first.folders(name)
    reject_count = first.read("quarantine").count()
    ids = [row.quarantine_id for row in second.read("quarantine").collect()]
    assert sorted(ids) == list(range(1, 2 * reject_count + 1))
    for name in ("quarantine", "run_log"):
        exported_df = read_export(
            spark, load.export_location(second, name), TABLES[name]
        )
        assert rows_of(exported_df) == rows_of(second.read(name))
    assert second.read("run_log").filter("started_at <= ended_at").count() == 10
    assert get_failed_checks(second) == {}


def test_abort_before_each_commit_causes_no_data_loss_or_duplicates(
    spark, source, location, monkeypatch
):
    original_commit, calls = Warehouse.commit, []

    def fail_every_other_commit(self, **changes):
        calls.append(changes)
        if len(calls) % 2:
            raise load.LoadStopped
        original_commit(self, **changes)

    monkeypatch.setattr(Warehouse, "commit", fail_every_other_commit)
    # Eight commits: table creation, dimension seeding, five batches and run finalization.
    for _ in range(8):
        with pytest.raises(load.LoadStopped):
            load.run_load(spark, source, location)
    assert_warehouse_matches_sql(load.run_load(spark, source, location), source)


def test_batch_failing_quality_gate_is_not_visible_to_readers(
    spark, tmp_path, location
):
    orders = [
        order(1, 1, "A"),
        order(2, 2, "B", order_date="2026-02-02"),
        order(3, 2, "C", quantity=""),
    ]
    options = load.LoadOptions(gate=load.reject_rate_gate(25))
    with pytest.raises(load.LoadStopped, match="orders_batch_2: 1 of 2"):
        load.run_load(spark, write_small_source(tmp_path, orders), location, options)
    row_counts = {
        name: df.count() for name, df in Warehouse(spark, location).tables().items()
    }
    assert row_counts == {**dict.fromkeys(TABLES, 1), "quarantine": 0}


def test_null_batch_number_raises_invalid_source_error(spark, tmp_path, location):
    source = write_small_source(tmp_path, [order(1, 1, "A"), order(2, None, "B")])
    with pytest.raises(WrongSource, match="1 order rows"):
        load.run_load(spark, source, location)


def test_corrections_upsert_is_resumable_and_idempotent(spark, source, location):
    def abort_second_batch(batch):
        if batch.run_id == 2:
            raise load.LoadStopped

    with pytest.raises(load.LoadStopped):
        load.run_load(
            spark,
            source,
            location,
            load.LoadOptions(ACCEPT_CORRECTIONS, 16, abort_second_batch),
        )
    resumed = load.run_load(
        spark, source, location, load.LoadOptions(ACCEPT_CORRECTIONS, 16)
    )
    assert_warehouse_matches_sql(
        resumed, source, fact_sales=expected_sql.ORDER_CORRECTIONS_UPSERT
    )
    rerun = load.run_load(
        spark, source, location, load.LoadOptions(ACCEPT_CORRECTIONS, 16)
    )
    assert rows_of(rerun.read("fact_sales")) == rows_of(resumed.read("fact_sales"))
    with pytest.raises(ValueError, match="another kind of job"):
        load.run_load(spark, source, location)


def test_replay_loads_each_recovered_order_once(spark, tmp_path, location):
    late_fields = {"customer_id": "K2", "order_date": "2026-05-05"}
    orders = [
        order(1, 1, "stored", **late_fields, quantity="9"),
        order(2, 1, "new", **late_fields, payment_method="cash"),
        order(3, 1, "new", **late_fields, quantity="2"),
        order(4, 2, "new", **late_fields, quantity="3"),
        order(5, 2, "stored"),
        order(6, 2, None, **late_fields),
        order(7, 2, "bad", **late_fields, quantity="0"),
    ]
    late_customer = {"line_no": 1, "customer_id": "K2"}
    source = write_small_source(tmp_path, orders, customer_additions=[late_customer])
    warehouse = load.run_load(spark, source, location)
    quarantine_before = rows_of(warehouse.read("quarantine"))
    additions_df = read_table(spark, source, "customer_additions")
    assert [
        masters.append_new_members(warehouse, "dim_customer", additions_df)
        for _ in "12"
    ] == [1, 0]

    outcomes = [row.outcome for row in sorted(replay_quarantine(warehouse).collect())]
    assert outcomes == ["already_loaded", *["recovered"] * 3, "no_order_id", "rejected"]
    assert replay_quarantine(warehouse).filter("outcome = 'recovered'").isEmpty()
    columns = ["order_id", "date_key", "customer_key", "quantity", "payment_method"]
    assert rows_of(warehouse.read("fact_sales").select(*columns)) == [
        ("new", 20260505, 2, 2, "CASH"),
        ("stored", 20260101, 1, 1, None),
    ]
    assert rows_of(warehouse.read("quarantine")) == quarantine_before
    assert get_failed_checks(warehouse) == {}

    warehouse.append(
        "fact_sales", warehouse.read("fact_sales").replace(2, 99, "customer_key")
    )
    expected_failures = {
        "fact_sales_primary_key": 2,
        "facts_match_log": 2,
        "customer_foreign_key": 1,
    }
    assert get_failed_checks(warehouse) == expected_failures


@pytest.mark.parametrize("second_id", [None, "P1"])
def test_master_data_with_null_or_duplicate_ids_is_rejected(spark, location, second_id):
    rows = [("P1", "a", "x", 1), (second_id, "b", "x", 2)]
    master_df = table(spark, rows, **RAW_SCHEMAS["product_master"])
    with pytest.raises(ConstraintError):
        masters.seed_dimensions(Warehouse(spark, location), {"dim_product": master_df})
    assert Warehouse(spark, location).is_empty("dim_product")


def test_only_empty_dimensions_are_seeded(spark, source, location):
    warehouse = Warehouse(spark, location)
    customers_df = read_table(spark, source, "customer_master")
    master_tables = {
        "dim_customer": customers_df,
        "dim_product": read_table(spark, source, "product_master"),
    }
    masters.seed_dimensions(
        warehouse, {"dim_customer": customers_df.filter("customer_id = 'K3'")}
    )
    assert masters.seed_dimensions(warehouse, master_tables) == ["dim_product"]
    assert warehouse.read("dim_customer").count() == 1


def test_batches_from_new_source_are_not_skipped_after_aborted_run(
    spark, tmp_path, location
):
    source_a = write_small_source(
        tmp_path / "a", [order(1, 1, "A1"), order(2, 2, "A2", quantity="0")]
    )
    with pytest.raises(load.LoadStopped):
        load.run_load(
            spark, source_a, location, load.LoadOptions(gate=load.reject_rate_gate(0))
        )
    source_b = write_small_source(
        tmp_path / "b", [order(1, 1, "B1"), order(2, 2, "B2")]
    )
    facts_df = load.run_load(spark, source_b, location).read("fact_sales")
    assert rows_of(facts_df.select("order_id")) == [("A1",), ("B1",), ("B2",)]


def test_run_log_attributes_delay_only_to_the_slow_batch(spark, tmp_path, location):
    delays = iter([0, 4, 0])

    def stage_with_delay(warehouse, priced_df):
        time.sleep(next(delays))
        return INSERT_ONLY.stage(warehouse, priced_df)

    source = write_small_source(
        tmp_path, [order(number, number, f"A{number}") for number in (1, 2, 3)]
    )
    options = load.LoadOptions(INSERT_ONLY._replace(stage=stage_with_delay))
    timings = sorted(
        load_times(load.run_load(spark, source, location, options).tables()).collect()
    )
    timestamps = [
        timestamp for row in timings for timestamp in (row.started_at, row.ended_at)
    ]
    assert all(earlier < later for earlier, later in pairwise(timestamps))
    assert (
        timings[1].elapsed_seconds > 4
        and timings[1].slowness_rank < timings[2].slowness_rank
    )


@pytest.mark.parametrize(
    "size, pushed", [(3, "In(order_id"), (500, "LessThanOrEqual(order_id")]
)
def test_order_id_filter_is_pushed_down_to_fact_scan(spark, location, size, pushed):
    warehouse = Warehouse(spark, location)
    warehouse.replace(
        {"facts": spark.range(1000, 5000, 2).selectExpr("string(id) AS order_id")}
    )
    batch_df = spark.range(2000, 2000 + size).selectExpr("string(id) AS order_id")
    existing_df = staging.find_existing_order_ids(warehouse, "facts", batch_df)
    assert (
        pushed in get_explain_output(existing_df, "formatted")
        and existing_df.count() == (size + 1) // 2
    )


def test_repair_loads_corrected_orders_once_and_reports_ignored_corrections(
    spark, tmp_path, location
):
    orders = [
        order(1, 1, "fine"),
        order(2, 1, "dated", order_datetime="junk", order_date="2026-05-05"),
        order(3, 2, "plain", quantity="0", discount_pct=None),
        order(4, 1, "renamed", quantity="0"),
        order(5, 1, "worse", quantity="0"),
    ]
    corrections = [
        (1, "quantity", "9"),
        (2, "order_datetime", None),
        (3, "quantity", "2"),
        (3, "discount_pct", "50"),
        (3, "updated_at", "2026-01-01"),
        (4, "quantity", "7"),
        (4, "order_id", "fine"),
        (5, "quantity", "1"),
        (5, "quantity", "junk"),
    ]
    sheets = [{"batch_no": 2, "column_names": ["order_id"]}]
    warehouse = load.run_load(
        spark, write_small_source(tmp_path, orders, batch_sheets=sheets), location
    )
    quarantine_before = rows_of(warehouse.read("quarantine"))
    correction_rows = [(line_no, *fields) for line_no, fields in enumerate(corrections)]
    corrections_df = table(spark, correction_rows, **RAW_SCHEMAS["order_repairs"])
    repair.repair_quarantine(warehouse, corrections_df)
    assert rows_of(
        warehouse.read(repair.OUTCOMES).select("source_line", "outcome")
    ) == [
        ("2", "recovered"),
        ("3", "recovered"),
        ("4", "already_loaded"),
        ("5", "rejected"),
    ]
    repair.repair_quarantine(warehouse, corrections_df)
    assert rows_of(
        warehouse.read("fact_sales").select("order_id", "date_key", "net_amount")
    ) == [
        ("dated", 20260505, 10.0),
        ("fine", 20260101, 10.0),
        ("plain", 20260101, 20.0),
    ]
    ignored = rows_of(warehouse.read(repair.IGNORED).select("line_no", "why"))
    assert ignored == [(0, "no_rejected_row"), (4, "unknown_column"), (7, "superseded")]
    assert (
        rows_of(warehouse.read("quarantine")) == quarantine_before
        and get_failed_checks(warehouse) == {}
    )


def write_source_with_rejects(directory):
    """Write three batches, with two invalid rows in the first and one in the last."""
    rejects = [
        order(line_no, batch_no, "X", quantity="-1")
        for line_no, batch_no in ((1, 1), (2, 1), (4, 3))
    ]
    return write_small_source(directory, [*rejects, order(3, 2, "A")])


def read_stored_keys(warehouse, name):
    return sorted(
        key for (key,) in warehouse.read(name).select(PRIMARY_KEYS[name]).collect()
    )


@pytest.mark.parametrize("options", [load.DEFAULT_OPTIONS, load.BACKFILL_OPTIONS])
def test_audit_id_sequence_resumes_without_scanning_audit_tables(
    spark, tmp_path, location, monkeypatch, options
):
    load.run_load(spark, write_source_with_rejects(tmp_path), location, options)
    reopened = Warehouse(spark, location)
    assert [read_stored_keys(reopened, name) for name in load.AUDIT_TABLES] == [
        [1, 2, 3]
    ] * 2
    monkeypatch.setattr(reopened, "read", lambda name: pytest.fail(f"{name} was read"))
    assert [masters.get_max_key(reopened, name) for name in load.AUDIT_TABLES] == [3, 3]


def test_audit_id_sequence_resumes_after_external_append_and_compaction(
    spark, tmp_path, location
):
    source = write_source_with_rejects(tmp_path)
    warehouse = load.run_load(spark, source, location, load.BACKFILL_OPTIONS)
    last_row_df = warehouse.read("quarantine").filter("quarantine_id = 3")
    warehouse.append(
        "quarantine",
        last_row_df.withColumn("quarantine_id", last_row_df.quarantine_id + 7),
    )
    assert masters.get_max_key(warehouse, "quarantine") == 10
    compact(warehouse)
    rerun = load.run_load(spark, source, location, load.BACKFILL_OPTIONS)
    assert read_stored_keys(rerun, "quarantine") == [1, 2, 3, 10, 11, 12, 13]
    assert read_stored_keys(rerun, "run_log") == [1, 2, 3, 4, 5, 6]
