"""Reading XLSX workbooks and loading from them. The damaged files are made up for the tests."""

import html
import io
import random
import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starclean.functions.dates import parse_timestamp
from starclean.plans.files import queries as file_queries
from starclean.plans.orders import expected_sql
from starclean.plans.orders.inputs import DATE_COLUMNS
from starclean.plans.orders.load import export_location, run_workbook_load
from starclean.plans.orders.queries import incremental_load_workbooks
from starclean.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from starclean.sources.workbooks import read_workbook_folder, scan_sheets
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_frame_matches_sql,
    evaluate_column_function,
    sort_rows,
    rows_of,
    sheet_xml,
    workbook,
    write_tables,
)


def test_scan_sheets_parses_all_cell_types(spark, tmp_path):
    shared = "<si><t> a&amp;b </t></si><si><r><t>ru</t></r><r><t>ns</t></r><rPh><t>x</t></rPh></si>"
    sheet = sheet_xml([["when", None, "name", "other"]]) + (
        '<row r="2"><c r="A2"><v>45718.15143519</v></c><c r="C2" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="str"><f>1</f><v>45718</v></c><c r="C3" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4"/><c r="C4" t="inlineStr"><is><t/></is></c></row>'
        '<row r="7"><c r="A7"><v>45718.999999</v></c><c r="C7"><v>1.50E+2</v></c></row>'
        '<row><c><v>1e99</v></c><c/><c t="b"><v>1</v></c></row>'
        '<row r="9"><c r="AC9"><v>1</v></c></row>'
    )
    sheets = {"data2": sheet_xml([["name"], ["unwanted"]]), "data": sheet}
    (tmp_path / "a.xlsx").write_bytes(workbook(sheets, shared))
    files_df = read_workbook_folder(spark, str(tmp_path))
    df = scan_sheets(
        files_df, "data", ["name", "when", "absent"], date_columns=["when"]
    ).rows()
    assert rows_of(df.select("row_no", "name", "when", "absent")) == [
        (2, " a&b ", "2025-03-02 03:38:04", None),
        (3, "runs", "45718", None),
        (7, "1.50E+2", "2025-03-03 00:00:00", None),
        (8, "TRUE", "1e99", None),
        (9, None, None, None),
    ]


def test_scan_sheets_handles_missing_headers_and_empty_sheets(spark, tmp_path):
    sheets = {
        "empty": "",
        "late": sheet_xml([[], ["name"], ["x"]]),
        "bare": sheet_xml([["name"]]),
    }
    (tmp_path / "a.xlsx").write_bytes(workbook(sheets))
    scan = scan_sheets(read_workbook_folder(spark, str(tmp_path)), ".*", ["name"])
    headers = dict(scan.sheets().select("sheet_name", "header").collect())
    assert headers == {"empty": [], "late": [], "bare": ["name"]}
    assert rows_of(scan.rows().select("row_no", "name")) == [(2, None), (3, None)]


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path, caplog):
    valid_sheet = sheet_xml([["order_id"], ["R1"]])
    valid = workbook({"orders_batch_1": valid_sheet})
    partially_corrupt = workbook(
        {"orders_batch_1": valid_sheet, "orders_batch_2": "<row>"}
    )
    missing_shared_string = workbook(
        {"orders_batch_1": '<row><c t="s"><v>5</v></c></row>'}
    )
    contents = [
        valid,
        valid[:-40],
        b"",
        partially_corrupt,
        missing_shared_string,
        valid,
    ]
    files = [
        {"workbook_id": n, "file_name": f"{n}.xlsx", "content": c}
        for n, c in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path, order_workbooks=files)
    scanned_df = file_queries.scan_workbook_sheets(spark, data_dir)
    assert rows_of(scanned_df.select("workbook_id", "order_id")) == [
        (0, "R1"),
        (5, "R1"),
    ]
    assert "4 unreadable" in caplog.text
    unreadable_df = file_queries.unreadable_workbooks(spark, data_dir)
    assert rows_of(unreadable_df.select("workbook_id")) == [(1,), (2,), (3,), (4,)]


def read_rows_with_regex(content, sheet_pattern):
    """Yield sheet rows with a naive reference parser, sufficient for the sample's uniform XML."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_all(pattern, member):
        return re.findall(pattern, archive.read(f"xl/{member}").decode(), re.DOTALL)

    def extract_text(xml):
        return html.unescape(re.sub("<.*?>", "", xml))

    shared = [
        extract_text(item) for item in find_all("<si>(.*?)</si>", "sharedStrings.xml")
    ]
    members = dict(
        find_all('Id="(.*?)".*?Target="(?:/xl/)?(.*?)"', "_rels/workbook.xml.rels")
    )
    for sheet, rel_id in find_all(
        f'<sheet name="({sheet_pattern})".*?id="(.*?)"', "workbook.xml"
    ):
        rows = defaultdict(dict)
        cells = find_all(r'<c r="([A-Z]+)(\d+)"([^/>]*)>(.*?)</c>', members[rel_id])
        for column_letters, row_no, attributes, xml in cells:
            value = (
                shared[int(extract_text(xml))]
                if 't="s"' in attributes
                else extract_text(xml)
            )
            name = rows["1"].get(column_letters, column_letters)
            if "t=" not in attributes and name in DATE_COLUMNS:
                value = str(
                    datetime(1899, 12, 30)
                    + timedelta(seconds=round(float(value) * 86400))
                )
            if value:
                rows[row_no][name] = value
        header = list(rows.pop("1").values())
        for row_no, row in rows.items():
            yield {**row, "sheet_name": sheet, "row_no": int(row_no), "header": header}


def read_sample_rows(data_dir, sheet_pattern):
    """Return rows from matching sheets of all readable workbooks, with their source position."""
    rows = []
    for record in pq.read_table(f"{data_dir}/order_workbooks.parquet").to_pylist():
        with suppress(zipfile.BadZipFile):
            parsed_rows = read_rows_with_regex(record["content"], sheet_pattern)
            rows += [
                {**row, "workbook_id": record["workbook_id"]} for row in parsed_rows
            ]
    return [
        {**row, "line_no": row["workbook_id"] * 10**7 + row["row_no"]} for row in rows
    ]


def test_sample_workbook_scan_matches_reference_parser(spark, larger_sample_dir):
    columns = ["workbook_id", "sheet_name", "row_no", *ORDER_FIELDS]
    expected = read_sample_rows(larger_sample_dir, r"orders_batch_\d+")
    scanned_df = file_queries.scan_workbook_sheets(spark, larger_sample_dir)
    assert expected and rows_of(scanned_df) == sort_rows(
        map(row.get, columns) for row in expected
    )


def test_sample_workbook_load_matches_reference_parser(
    spark, larger_sample_dir, tmp_path
):
    orders = read_sample_rows(larger_sample_dir, r"orders_batch_\d+")
    timestamps = evaluate_column_function(
        spark, parse_timestamp, [row.get("updated_at") for row in orders]
    )
    for row, updated_at in zip(orders, timestamps, strict=True):
        row |= {
            "batch_no": int(row["sheet_name"].split("_")[-1]),
            "updated_at": updated_at,
        }
        if "discount_pct" not in row["header"]:
            row["discount_pct"] = "0"
    reference_dir = write_tables(
        tmp_path,
        order_batches=orders,
        customer_master=deduplicate_by_key(
            read_sample_rows(larger_sample_dir, "customers"), "customer_id"
        ),
        product_master=deduplicate_by_key(
            read_sample_rows(larger_sample_dir, "products"), "product_id"
        ),
    )
    facts_df = incremental_load_workbooks(spark, larger_sample_dir)
    assert not facts_df.isEmpty()
    assert_frame_matches_sql(facts_df, reference_dir, expected_sql.INCREMENTAL_LOAD)


def deduplicate_by_key(rows, key):
    latest_first = sorted(rows, key=lambda row: -row["line_no"])
    return list({row[key]: row for row in latest_first if key in row}.values())


def build_sheet_xml(rows, columns):
    def format_cell(value):
        return value.isoformat(" ") if isinstance(value, datetime) else value

    return sheet_xml(
        [columns, *([format_cell(row.get(name)) for name in columns] for row in rows)]
    )


def build_order_workbooks(tables):
    """Split the order tables into two workbooks with randomized order-sheet column positions.

    Also include two files that add no new data: a duplicate product master and a corrupt file.
    """
    rng = random.Random(2)
    headers = {
        sheet["batch_no"]: sheet["column_names"] for sheet in tables["batch_sheets"]
    }
    workbooks = []
    for half in (0, 1):

        def get_half(rows, half=half):
            sorted_rows = sorted(rows, key=lambda row: row["line_no"])
            return (
                sorted_rows[len(rows) // 2 :] if half else sorted_rows[: len(rows) // 2]
            )

        sheets = {
            "customers": build_sheet_xml(
                get_half(tables["customer_master"]), list(CUSTOMER_FIELDS)
            ),
            "products": build_sheet_xml(
                get_half(tables["product_master"]), list(PRODUCT_FIELDS)
            ),
        }
        for batch_no in {
            *headers,
            *(row["batch_no"] for row in tables["order_batches"]),
        }:
            columns = rng.sample(list(ORDER_FIELDS), len(ORDER_FIELDS))
            if "discount_pct" not in headers.get(batch_no, columns):
                columns.remove("discount_pct")
            rows = get_half(
                [row for row in tables["order_batches"] if row["batch_no"] == batch_no]
            )
            sheets[f"orders_batch_{batch_no}"] = build_sheet_xml(rows, columns)
        workbooks.append(workbook(sheets))
    duplicate_products = build_sheet_xml(tables["product_master"], list(PRODUCT_FIELDS))
    return [*workbooks, workbook({"products": duplicate_products}), b"cut short"]


def test_workbook_load_matches_table_load(spark, tmp_path):
    tables = make_edge_case_tables(seed=4)
    workbooks = build_order_workbooks(tables)
    files = [
        {"workbook_id": n, "file_name": "x", "content": c}
        for n, c in enumerate(workbooks)
    ]
    data_dir = write_tables(tmp_path / "tables", **tables, order_workbooks=files)
    facts_df = incremental_load_workbooks(spark, data_dir)
    assert_frame_matches_sql(facts_df, data_dir, expected_sql.INCREMENTAL_LOAD)

    (tmp_path / "books").mkdir()
    for index, content in enumerate(workbooks):
        (tmp_path / "books" / f"dealer_{index}.XLSX").write_bytes(content)
    warehouse = run_workbook_load(
        spark, str(tmp_path / "books"), str(tmp_path / "warehouse")
    )
    run_log_df = warehouse.read("run_log").drop("started_at", "ended_at")
    assert rows_of(warehouse.read("fact_sales")) == rows_of(facts_df)
    assert_frame_matches_sql(run_log_df, data_dir, expected_sql.INCREMENTAL_RUN_LOG)
    quarantine_df = warehouse.read("quarantine")
    assert_frame_matches_sql(
        quarantine_df, data_dir, expected_sql.INCREMENTAL_QUARANTINE
    )
    export_path = export_location(warehouse, "unreadable_files") + "/current"
    [unreadable] = spark.read.csv(export_path, header=True).collect()
    assert unreadable.file_name == "dealer_3.XLSX"
    with pytest.raises(FileNotFoundError, match="xlsx"):
        run_workbook_load(spark, data_dir, warehouse.location)
