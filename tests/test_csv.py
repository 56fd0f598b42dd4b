"""CSV in and out. The awkward and malformed content is made up for the tests."""

import csv
import io
import random
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from starclean.operators.columns import string_schema
from starclean.plans.files.queries import scan_csv_typed
from starclean.runtime import scratch
from starclean.sources import csv_files, inputs
from starclean.sources.csv_export import export_csv, append_to_export, read_export
from starclean.sources.csv_files import read_csv_folder, read_records
from starclean.sources.csv_inference import read_csv_inferred
from starclean.sources.csv_text import MISSING_TOKENS, parse_csv_files
from starclean.sources.tables import WrongSource
from tests.support import get_explain_output, sort_rows, rows_of, settings, table

UTF8_BOM = b"\xef\xbb\xbf"
FIELD_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\t",
    "#",
    "ก",
    "NA",
    "nan",
    "'",
    "\0",
]
FIELD_FRAGMENTS += [chr(0xFDD0), "\N{ZERO WIDTH NO-BREAK SPACE}"]


def random_records(seed, count):
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(4))) for _ in "abc"]
        for _ in range(count)
    ]


def test_read_csv_folder_parses_python_csv_writer_output(spark, tmp_path):
    expected = []
    dialects = [
        ("\n", csv.QUOTE_MINIMAL, "utf-8"),
        ("\r\n", csv.QUOTE_ALL, "utf-8-sig"),
    ]
    for file_id, (line_end, quoting, encoding) in enumerate(dialects, 1):
        records, buffer = random_records(file_id, 500), io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
            ["ABC", *records]
        )
        content = buffer.getvalue().removesuffix(line_end).encode(encoding)
        (tmp_path / f"log {file_id}.csv").write_bytes(content)
        expected += [
            (
                file_id,
                record_no,
                *(None if field in MISSING_TOKENS else field for field in record),
            )
            for record_no, record in enumerate(records, 1)
        ]
    assert rows_of(read_csv_folder(spark, str(tmp_path), list("abc"))) == sort_rows(
        expected
    )


def test_handles_empty_files_and_irregular_records(spark, tmp_path):
    long_field = 'x""' * 100_000
    (tmp_path / "0.csv").write_bytes(b"")
    (tmp_path / "1.csv").write_bytes(UTF8_BOM)
    (tmp_path / "2.csv").write_bytes(UTF8_BOM + b"A,B\r\n")
    (tmp_path / "3.csv").write_bytes(
        UTF8_BOM + b'\nA,B\n\nshort\r\n\r\n12" pan, NA\n,\n \n1,2,3\n'
    )
    (tmp_path / "4.csv").write_text(f'A,B\n"{long_field}",end')
    (tmp_path / "notes.txt").write_text("not,data\nat,all")
    assert rows_of(read_csv_folder(spark, str(tmp_path), ["a", "b"])) == [
        (3, 1, "short", None),
        (3, 2, '12" pan', " NA"),
        (3, 3, None, None),
        (3, 4, " ", None),
        (3, 5, "1", "2"),
        (4, 1, 'x"' * 100_000, "end"),
    ]


def read_in_order(spark, folder, columns, block_bytes="1m"):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        df = inputs.read_input(spark, str(folder), string_schema(*columns))
    return [row[1:] for row in df.orderBy("line_no").collect()]


def test_preserves_row_order_across_file_splits(spark, tmp_path, as_if_large):
    (tmp_path / "log.csv").write_text("A\n" + "".join(f"{n}\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_records(spark, str(tmp_path))
    assert len(records_df.inputFiles()) > 5
    assert read_in_order(spark, tmp_path, "a", "400") == [
        (str(n),) for n in range(5000)
    ]


def test_partition_size_is_bounded_by_input_split_size(spark, tmp_path):
    (tmp_path / "log.csv").write_text("123456789\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_records(spark, str(tmp_path))
    partition_sizes = [
        size for _, size in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 101


@pytest.mark.parametrize("block_bytes", ["300", "2000", "1m"])
def test_reassembles_multiline_records_across_splits(spark, tmp_path, block_bytes):
    records = [
        *random_records(3, 300),
        ["long", "line\n" * 900, "end"],
        *random_records(4, 300),
    ]
    for name, file_records in (("1.csv", records[:400]), ("2.CSV", records[400:])):
        buffer, rng = io.StringIO(), random.Random(name)
        for record in [[], "ABC", *file_records, []]:
            csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(
                record
            )
        (tmp_path / name).write_bytes(buffer.getvalue().encode("utf-8-sig"))
    assert read_in_order(spark, tmp_path, "abc", block_bytes) == [
        tuple(None if field in MISSING_TOKENS else field for field in record)
        for record in records
    ]


EDGE_CASE_FILES = {
    b'A,B\r\n"a\r\nb",k\r\n1,k\n2,k\n3,k\r\n': [
        (field, "k") for field in ("a\r\nb", *"123")
    ],
    b"A,B\nx,NA\r\nNA,x\r\n": [("x", None), (None, "x")],
    b'A,B\n12" pan,x\nz,y\n9" lid,"2\nlines"\n': [
        ('12" pan', "x"),
        ("z", "y"),
        ('9" lid', "2\nlines"),
    ],
    b'A,B\nfirst,x\n"cut,y\n'
    + b"z,z\n" * 30: [("first", "x"), ('"cut', "y"), *[("z", "z")] * 30],
    UTF8_BOM
    + b'A,B\r\n" ""y"",\nz\\",NA\r\n\r\n pad ,""\r\n': [
        (' "y",\nz\\', None),
        (" pad ", None),
    ],
    b"A,B\nlast,null": [("last", None)],
}


@pytest.mark.parametrize("block_bytes", ["7", "1m"])
def test_parses_edge_case_files_regardless_of_split_size(
    spark, tmp_path, block_bytes, caplog
):
    for index, content in enumerate(EDGE_CASE_FILES):
        (tmp_path / f"{index}.csv").write_bytes(content)
    (tmp_path / "7.csv.bak").write_bytes(b"A,B\nold,copy")
    expected = [record for records in EDGE_CASE_FILES.values() for record in records]
    assert read_in_order(spark, tmp_path, "ab", block_bytes) == expected
    assert "7.csv.bak" in caplog.text


def test_file_reader_matches_binary_column_parser_on_random_content(spark, tmp_path):
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x",
        UTF8_BOM.decode(),
    ]
    files = [
        (n, "".join(random.Random(n).choices(fragments, k=70)).encode())
        for n in range(1, 41)
    ]
    for file_id, content in files:
        (tmp_path / f"{file_id:02}.csv").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        from_disk_df = read_csv_folder(spark, str(tmp_path), list("abcd"))
    binary_df = spark.createDataFrame(files, "file_id bigint, content binary")
    assert rows_of(from_disk_df) == rows_of(parse_csv_files(binary_df, list("abcd")))


def test_resolves_columns_by_name(spark, tmp_path):
    header = UTF8_BOM + b"B,Extra no.,Line_No,file_id,A\n"
    (tmp_path / "1.csv").write_bytes(header + b"2,x,9,9,1\n4,y,8,8,3\n")
    df = inputs.read_input(spark, str(tmp_path), string_schema("a", "b"))
    assert [row[1:] for row in df.orderBy("line_no").collect()] == [
        ("1", "2"),
        ("3", "4"),
    ]
    with pytest.raises(WrongSource, match="lacks the columns c"):
        inputs.read_input(spark, str(tmp_path), string_schema("a", "c"))


def test_accepts_reordered_columns_but_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "right.csv").write_bytes(UTF8_BOM + b'"A",b\r\n1,2\r\n')
    df = inputs.read_input(spark, str(tmp_path), string_schema("a", "b"))
    assert rows_of(df.select("b")) == [("2",)]
    (tmp_path / "swapped.csv").write_bytes(b"B,A\n2,1\n")
    assert read_in_order(spark, tmp_path, "ab") == [("1", "2")] * 2
    (tmp_path / "other.csv").write_bytes(b"A,C\n1,3\n")
    with pytest.raises(WrongSource, match="other.csv lacks the columns b"):
        inputs.read_input(spark, str(tmp_path), string_schema("a", "b")).collect()


def test_infers_schema_across_files_by_column_name(spark, tmp_path):
    header = UTF8_BOM + b"N,Unit.Price,Day,Gap\n"
    (tmp_path / "1.csv").write_bytes(header + b" 1,2,2026-01-01,\nNA,3,x,None\n")
    (tmp_path / "2.csv").write_bytes(b"Unit.Price,N\n1e1,+4\n")
    typed_df = read_csv_inferred(spark, str(tmp_path))
    expected_dtypes = {
        "N": "bigint",
        "Unit.Price": "double",
        "Day": "string",
        "Gap": "double",
    }
    assert typed_df.dtypes[2:] == list(expected_dtypes.items())
    assert rows_of(typed_df) == [
        (1, 1, 1, 2.0, "2026-01-01", None),
        (1, 2, None, 3.0, "x", None),
        (2, 1, 4, 10.0, None, None),
    ]


@pytest.mark.parametrize("mark", [True, False])
def test_export_round_trip_preserves_values(spark, tmp_path, mark):
    schema = string_schema(*"abc")
    records = random_records(9, 1500)
    export_dir = export_csv(
        table(spark, records, **schema), str(tmp_path), byte_order_mark=mark
    )
    stdlib_records = []
    for file in Path(export_dir).glob("*.csv"):
        assert file.read_bytes().startswith(UTF8_BOM * mark + b"a,b,c")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            stdlib_records += list(csv.reader(csv_file))[1:]
    assert sorted(stdlib_records) == sorted(records)
    exported_df = read_export(spark, str(tmp_path), schema)
    assert rows_of(exported_df) == sort_rows(
        [field or None for field in record] for record in records
    )


def test_read_export_fully_scans_materialized_lines_only_twice(spark, tmp_path):
    source_df = spark.range(500).selectExpr(
        "IF(id % 100 = 0, 'two\\nlines', string(id)) AS a"
    )
    export_csv(source_df, str(tmp_path))
    plans, materialized_dfs = [], []

    def materialize_spy(df):
        plans.append(get_explain_output(df))
        materialized_dfs.append(scratch.store(df))
        return materialized_dfs[-1]

    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
        patch.multiple(
            csv_files, materialize=materialize_spy, materialize_large=materialize_spy
        ),
    ):
        exported_df = read_export(spark, str(tmp_path), string_schema("a"))
        plans.append(get_explain_output(exported_df))
    assert rows_of(exported_df) == rows_of(source_df)
    [lines_df] = [df for df in materialized_dfs if df.count() >= 500]
    lines_dir = Path(lines_df.inputFiles()[0]).parent.name
    scans = [node for plan in plans for node in plan.splitlines() if lines_dir in node]
    assert len([scan for scan in scans if "_block,true)" not in scan]) == 2


@pytest.mark.parametrize("block_bytes", ["5", "1m"])
def test_read_export_drops_only_headers_regardless_of_offset(
    spark, tmp_path, block_bytes, as_if_large
):
    files = [
        b"",
        UTF8_BOM + b"a,b\n",
        b'\n\r\n\r\r\n\n\n"a\n\nsplit",b\n1,x\n1,x\n,\n',
        b'"a\nsplit",b\r2,"x\n\n\n\n\n\n\ny"\n"3\n","\n"\n"cut,z\n4',
    ]
    (tmp_path / "current").mkdir()
    for index, content in enumerate(files):
        (tmp_path / "current" / f"{index}.csv").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        exported_df = read_export(spark, str(tmp_path), string_schema("a", "b"))
    multiline_rows = [("2", "x" + "\n" * 7 + "y"), ("3\n", "\n")]
    single_line_rows = [
        ("1", "x"),
        ("1", "x"),
        (None, None),
        ('"cut', "z"),
        ("4", None),
    ]
    assert rows_of(exported_df) == sort_rows(multiline_rows + single_line_rows)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    export_dir = str(tmp_path)
    schema = {"id": "bigint"}
    with pytest.raises(FileNotFoundError):
        read_export(spark, export_dir, schema)
    export_csv(spark.range(3), export_dir)
    with pytest.raises(Exception, match="disk full"):
        export_csv(
            spark.range(3).select(raise_error("disk full").cast("bigint")), export_dir
        )
    assert rows_of(read_export(spark, export_dir, schema)) == [(0,), (1,), (2,)]
    export_csv(spark.range(7, 8), export_dir)
    assert rows_of(read_export(spark, export_dir, schema)) == [(7,)]
    assert read_ids_without_spark(tmp_path) == [7]


def read_ids_without_spark(export_dir):
    lines_per_file = (
        file.read_text("utf-8-sig").splitlines() for file in export_dir.rglob("*.csv")
    )
    return sorted(
        int(row["id"]) for lines in lines_per_file for row in csv.DictReader(lines)
    )


def test_append_to_export_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    append_to_export(spark.range(1, 1), "id", 0, str(tmp_path))
    [first_file] = tmp_path.rglob("*.csv")
    for max_id in (3, 3, 5):
        append_to_export(spark.range(1, max_id + 1), "id", max_id, str(tmp_path))
        assert read_ids_without_spark(tmp_path) == list(range(1, max_id + 1))
    assert first_file.read_text() == "id\n"
    with pytest.raises(FileExistsError):
        append_to_export(spark.range(1, 3), "id", 2, str(tmp_path))


@pytest.mark.parametrize("feed", ["shop", "store", "web"])
def test_sample_feed_type_inference_matches_python_reference(spark, sample_dir, feed):
    expected = []
    for file in inputs.read_feed_files(spark, sample_dir, feed).collect():
        buffer = io.StringIO(bytes(file.content).decode("utf-8-sig"), newline="")
        header, *records = filter(None, csv.reader(buffer))
        normalized = (
            [None if field in MISSING_TOKENS else field for field in record]
            for record in records
        )
        expected += [
            (file.file_id, record_no, *fields)
            for record_no, fields in enumerate(normalized, 1)
        ]
    columns, dtypes = list(zip(*expected)), []
    for index, values in enumerate(columns[2:], 2):
        for dtype, convert in (("bigint", int), ("double", float), ("string", str)):
            with suppress(ValueError):
                columns[index] = [value and convert(value) for value in values]
                dtypes.append(dtype)
                break
    typed_df = scan_csv_typed(spark, sample_dir, feed)
    assert typed_df.dtypes[2:] == list(zip(header, dtypes))
    assert rows_of(typed_df) == sort_rows(zip(*columns))
