"""End-to-end CLI tests, from input files to warehouse tables and reports.

All names and addresses are synthetic test data.
"""

import csv
from pathlib import Path

import pytest

from starclean.cli import main
from starclean.plans.products.expected_sql import CONFORMED_PRODUCT_SALES
from starclean.plans.store import expected_sql as store_sql
from starclean.plans.store import history, reports
from starclean.plans.store import star as store_star
from starclean.plans.transactions import expected_sql as transactions_sql
from starclean.plans.transactions.queries import transactions_clean
from starclean.sources.csv_export import read_export
from starclean.sources.tables import STORE_LOGS
from starclean.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, make_csv_bytes
from tests.support import (
    assert_frame_matches_sql,
    connect_duckdb,
    sort_rows,
    rows_of,
    write_rows,
    write_tables,
)

SALE = {"sale_id": "T1", "store_code": "b1", "sale_date": "03/04/2026", "quantity": "1"}
ORDER = {
    "customer_name": "ann lee",
    "product": "pan",
    "order_date": "Mar 5, 2026",
    "quantity": 2,
}


@pytest.fixture
def run(spark):
    return lambda *arguments: main([str(argument) for argument in arguments], spark)


def read_exported_records(export_dir):
    records = []
    for file in Path(export_dir).rglob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbf")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_shop_refresh_preserves_star_schema_when_csv_values_are_unparseable(
    run, spark, tmp_path, capsys
):
    source = tmp_path / "orders.csv"
    warehouse = tmp_path / "warehouse"
    valid_order = {**ORDER, "unit_price": "฿1,250.50"}
    source.write_bytes(
        make_csv_bytes(
            "shop",
            [valid_order, valid_order, {**valid_order, "customer_name": " ANN LEE"}],
        )
    )
    assert run("refresh", "shop", source, warehouse) == 0
    source.write_bytes(make_csv_bytes("shop", [{**ORDER, "unit_price": "TBC"}]))
    assert run("refresh", "shop", source, warehouse) == 1
    assert "prices_and_dates_readable (1 rows)" in capsys.readouterr().err
    facts_df = Warehouse(spark, str(warehouse)).read("fact_sales")
    assert rows_of(facts_df) == [(1, 1, 1, 2501.0), (2, 1, 1, 2501.0)]
    assert run("report", "top-spenders", warehouse, "--export", tmp_path / "top") == 0
    [top_spender] = read_exported_records(tmp_path / "top")
    assert (top_spender["customer_name"], top_spender["total_spend_text"]) == (
        "Ann Lee",
        "5,002.00",
    )


def test_store_refresh_overwrites_tables_rejects_invalid_data_and_reports_counts(
    spark, tmp_path
):
    (tmp_path / "logs").mkdir()

    def refresh(*sales):
        (tmp_path / "logs" / "1.csv").write_bytes(
            make_csv_bytes("store", sales, "\r\n", mark=True)
        )
        return store_star.run_refresh(
            spark, str(tmp_path / "logs"), str(tmp_path / "warehouse")
        )

    refresh({**SALE, "sale_id": "old"})
    result = refresh({**SALE, "unit_price": "0.25", "discount_percent": "50"}, SALE)
    row_counts = dict.fromkeys(
        ["dim_location", "dim_product", "dim_date", "fact_sales"], 1
    )
    assert result.sizes == {"raw_rows": 2, "repeated_sale_ids": 1, **row_counts}
    files_before = set((tmp_path / "warehouse").rglob("*"))
    assert refresh({**SALE, "discount_percent": "120"}).violations == {
        "discount_in_range": 1
    }
    assert set((tmp_path / "warehouse").rglob("*")) == files_before
    facts_df = Warehouse(spark, str(tmp_path / "warehouse")).read("fact_sales")
    assert rows_of(facts_df) == [
        ("T1", 20260403, "B1", "PROD-001", 1, 0.25, 50.0, 0.12)
    ]


def test_store_reports_require_only_warehouse_tables(
    run, spark, sample_dir, tmp_path, as_if_large
):
    assert run("refresh", "store", f"{sample_dir}/store_logs.parquet", tmp_path) == 0
    star_tables = Warehouse(spark, str(tmp_path)).tables()
    top_products_df = reports.top_branch_products(star_tables)
    assert_frame_matches_sql(
        top_products_df, sample_dir, store_sql.STORE_TOP_BRANCH_PRODUCTS
    )
    monthly_sales_df = reports.sales_by_month(star_tables)
    assert_frame_matches_sql(
        monthly_sales_df, sample_dir, store_sql.STORE_SALES_BY_MONTH
    )
    assert run("store-history", f"{sample_dir}/store_logs.parquet", tmp_path) == 0
    sales_as_of_df = history.sales_as_of(Warehouse(spark, str(tmp_path)).tables())
    assert_frame_matches_sql(sales_as_of_df, sample_dir, store_sql.STORE_SALES_AS_OF)


def test_conforms_products_from_three_persisted_star_schemas(run, sample_dir, tmp_path):
    warehouses = [tmp_path / name for name in ("shop", "store", "order")]
    assert (
        run("refresh", "shop", f"{sample_dir}/shop_orders.parquet", warehouses[0]) == 0
    )
    assert (
        run("refresh", "store", f"{sample_dir}/store_logs.parquet", warehouses[1]) == 0
    )
    assert (
        run("load-orders", sample_dir, warehouses[2], "--batches-per-pass", "16") == 0
    )
    for _ in range(2):
        assert (
            run(
                "conform-products",
                *warehouses,
                tmp_path / "all",
                "--export",
                tmp_path / "out",
            )
            == 0
        )
    with connect_duckdb(sample_dir) as connection:
        expected = {
            row[0]: row[3] for row in connection.sql(CONFORMED_PRODUCT_SALES).fetchall()
        }
    rows = read_exported_records(tmp_path / "out")
    assert sorted(
        (int(row["conformed_key"]), int(row["sale_count"])) for row in rows
    ) == sorted(expected.items())


def test_clean_exports_transactions_and_quality_report_from_csv(run, spark, tmp_path):
    raw_rows = make_edge_case_tables(seed=5, size=40)["web_transactions"]
    (tmp_path / "raw.csv").write_bytes(make_csv_bytes("web", raw_rows))
    assert run("clean", tmp_path / "raw.csv", tmp_path / "out") == 0
    cleaned_rows = read_exported_records(tmp_path / "out" / "transactions_clean")
    report = {
        row["metric"]: row
        for row in read_exported_records(tmp_path / "out" / "quality_report")
    }
    assert len(report) == 8
    assert report["Total Rows"]["count_before"] == "44"
    assert report["Total Rows"]["count_after"] == str(len(cleaned_rows)) == "40"


def test_clean_overwrites_previous_export(run, spark, sample_dir, tmp_path):
    edge_case_dir = write_tables(tmp_path / "raw", **make_edge_case_tables(seed=8))
    for data_dir in (sample_dir, edge_case_dir):
        assert run("clean", f"{data_dir}/web_transactions.parquet", tmp_path) == 0
    with connect_duckdb(edge_case_dir) as connection:
        expected = connection.sql(transactions_sql.TRANSACTIONS_CLEAN).fetchall()
    schema = dict(transactions_clean(spark, edge_case_dir).dtypes)
    exported_df = read_export(spark, str(tmp_path / "transactions_clean"), schema)
    assert rows_of(exported_df) == sort_rows(
        [None if v == "" else v for v in row] for row in expected
    )


def test_order_commands(run, sample_dir, tmp_path, capsys):
    assert run("check-orders", sample_dir) == 1
    assert "order_id_primary_key" in capsys.readouterr().err
    assert run("load-orders", sample_dir, tmp_path, "--max-reject-pct", "0") == 1
    assert run("load-orders", sample_dir, tmp_path, "--batches-per-pass", "4") == 0
    assert run("repair", f"{sample_dir}/order_repairs.parquet", tmp_path) == 0
    assert run("report", "load-times", tmp_path) == 0
    assert (
        run(
            "replay",
            tmp_path,
            "--customers",
            f"{sample_dir}/customer_additions.parquet",
        )
        == 0
    )
    capsys.readouterr()
    assert run("compact", tmp_path) == 0
    assert f"{tmp_path}/fact_sales/" in capsys.readouterr().out
    assert run("replay", tmp_path) == 0
    assert run("verify", tmp_path) == 0
    assert run("load-orders", sample_dir, tmp_path, "--corrections") == 2
    capsys.readouterr()
    assert run("sql", tmp_path, "SELECT batch_name FROM run_log WHERE run_id = 1") == 0
    assert "orders_batch_1" in capsys.readouterr().out


def test_watch_and_describe_commands(run, spark, sample_dir, tmp_path, capsys):
    batches_path = f"{sample_dir}/order_batches.parquet"
    assert (
        run("watch", "first-sales", f"{sample_dir}/store_logs.parquet", tmp_path) == 0
    )
    assert run("watch-orders", batches_path, tmp_path, sample_dir, "--daily-sales") == 0
    assert not any(
        df.isEmpty() for df in Warehouse(spark, str(tmp_path)).tables().values()
    )
    assert run("describe", "shop", f"{sample_dir}/shop_orders.parquet") == 0
    assert "distinct_count" in capsys.readouterr().out


def test_query_command_exports_results(run, spark, sample_dir, tmp_path):
    assert run("query", "profile_missing", sample_dir, "--export", tmp_path) == 0
    assert len(read_exported_records(tmp_path)) == 15


def test_reports_missing_inputs(run, tmp_path, capsys):
    assert run("clean", tmp_path / "absent.csv", tmp_path / "out") == 2
    assert f"Source not found: {tmp_path / 'absent.csv'}" in capsys.readouterr().err
    assert run("report", "row-counts", tmp_path) == 2
    assert not (tmp_path / "out").exists()


def test_invalid_sources_and_commands_leave_warehouse_unchanged(
    run, spark, sample_dir, tmp_path, capsys
):
    schema = {name: dtype for name, dtype in STORE_LOGS.items() if name != "line_no"}
    write_rows(
        tmp_path / "logs" / "1.parquet", schema, [SALE, {**SALE, "quantity": "2"}]
    )
    write_rows(tmp_path / "logs" / "2.parquet", schema, [{**SALE, "quantity": "3"}])
    (tmp_path / "nothing").mkdir()
    warehouse = tmp_path / "star"
    shop_orders = f"{sample_dir}/shop_orders.parquet"
    assert run("refresh", "store", tmp_path / "logs", warehouse) == 0

    error_cases = {
        "No CSV or Parquet files": (
            "refresh",
            "store",
            tmp_path / "nothing",
            warehouse,
        ),
        "lacks the columns sale_id, store_code": (
            "refresh",
            "store",
            shop_orders,
            warehouse,
        ),
        "another kind of job": ("refresh", "shop", shop_orders, warehouse),
        "no table 'dim_customer'": ("report", "top-spenders", warehouse),
        "nonsense": ("sql", warehouse, "SELECT nonsense FROM fact_sales"),
    }
    for message, arguments in error_cases.items():
        assert run(*arguments) == 2
        assert message in capsys.readouterr().err
    facts_df = Warehouse(spark, str(warehouse)).read("fact_sales")
    assert rows_of(facts_df.select("sale_id", "quantity")) == [("T1", 1)]
