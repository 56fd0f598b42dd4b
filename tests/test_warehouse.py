"""Tests for warehouse commits, reads, upserts, compaction and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from starclean.runtime import scratch, storage
from starclean.sources import maintenance
from starclean.sources.merge import Upsert
from starclean.sources.warehouse import TableChange, Warehouse, extract_folder
from tests.support import sort_rows, rows_of, table


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "sales warehouse")


def test_create_if_absent_applies_schema_and_preserves_existing_tables(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.replace({"old": spark.range(2)})
    schemas = {
        "old": {"id": "bigint"},
        "new": {"day": "date", "total": "decimal(20,2)"},
    }
    assert warehouse.create_if_absent(schemas) == ["new"]
    assert warehouse.create_if_absent(schemas) == []
    tables = Warehouse(spark, location).tables()
    assert tables["new"].dtypes == list(schemas["new"].items())
    assert (tables["old"].count(), tables["new"].count()) == (2, 0)


def test_append_returns_row_count_and_is_visible_to_sql(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"numbers": {"id": "bigint"}})
    assert [warehouse.append("numbers", spark.range(n)) for n in (3, 0, 2)] == [3, 0, 2]
    assert rows_of(Warehouse(spark, location).sql("SELECT sum(id) FROM numbers")) == [
        (4,)
    ]


def test_failed_replace_leaves_all_tables_unchanged(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace({"a": spark.range(5), "b": failing_df})
    assert [df.count() for df in Warehouse(spark, location).tables().values()] == [1, 1]


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, location):
    Warehouse(spark, location).replace({"a": spark.range(1)})
    stale_warehouse = Warehouse(spark, location)
    Warehouse(spark, location).replace({"a": spark.range(5)})
    assert stale_warehouse.read("a").count() == 1
    with pytest.raises(FileExistsError):
        stale_warehouse.append("a", spark.range(1))
    assert Warehouse(spark, location).read("a").count() == 5
    stale_warehouse.catch_up()
    stale_warehouse.append("a", spark.range(1))
    assert Warehouse(spark, location).read("a").count() == 6


def test_upsert_rewrites_only_folders_with_updated_rows(spark, location, as_if_large):
    schema = {"key": "string", "version": "int", "since": "int"}
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"t": schema})
    warehouse.append(
        "t", table(spark, [("a", 5, 1), ("b", 5, 1), (None, 5, 1)], **schema)
    )
    warehouse.append("t", table(spark, [("c", 5, 2)], **schema))
    rewritten, unchanged = warehouse.folders("t")
    updates_df = table(
        spark, [("a", 6, 3), (None, 6, 3), ("c", 4, 3), ("d", 1, 3)], **schema
    )

    upsert = Upsert(warehouse, "t", "key", col("version"), keep_lowest=["since"])
    change = upsert.stage(updates_df)
    warehouse.commit(changes={"t": change})
    assert change.growth(warehouse.folder_rows([*change.added, *change.dropped])) == 1
    assert unchanged in warehouse.folders("t") and rewritten not in warehouse.folders(
        "t"
    )
    expected = {("a", 6, 1), ("b", 5, 1), (None, 6, 1), ("c", 5, 2), ("d", 1, 3)}
    assert sorted(rows_of(warehouse.read("t")), key=repr) == sorted(expected, key=repr)
    assert upsert.stage(updates_df) == TableChange()


def test_stage_steps_matches_sequential_upserts(spark, location):
    schema = {"key": "string", "version": "int", "since": "int"}
    rng = random.Random(4)
    keys = [None, *map(str, range(25))]
    warehouse = Warehouse(spark, location)
    expected = {}
    warehouse.create_if_absent({"t": schema})
    upsert = Upsert(warehouse, "t", "key", col("version"), keep_lowest=["since"])
    for steps in ([-1, 0, 2], [3, 10, 11]):
        updates = [
            (k, rng.randrange(6), step) for step in steps for k in rng.sample(keys, 12)
        ]
        changes = upsert.stage_steps(table(spark, updates, **schema), step="since")
        for step in steps:
            for key, version, since in (
                update for update in updates if update[2] == step
            ):
                if key not in expected or version > expected[key][1]:
                    expected[key] = (
                        key,
                        version,
                        expected[key][2] if key in expected else since,
                    )
            warehouse.commit(changes={"t": changes[step]})
            assert rows_of(warehouse.read("t")) == sort_rows(expected.values())


def test_compaction_merges_small_folders_and_preserves_rows(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"t": {"id": "bigint"}, "empty": {"id": "bigint"}})
    df = spark.range(12).selectExpr("id", "-id AS undeclared", "least(id, 2) AS piece")
    partitions = warehouse.write_split("t", df, "piece")
    warehouse.commit(changes={"t": TableChange(list(partitions.values()))})
    uncommitted = warehouse.write("t", spark.range(1))

    assert maintenance.compact(warehouse, full_folder_rows=10) == {"t": 2}
    assert maintenance.compact(warehouse, full_folder_rows=10) == {}
    folders = Warehouse(spark, location).folders("t")
    assert len(folders) == 2 and partitions["2"] in folders
    compacted_df = warehouse.read_folders(
        folders, {"id": "bigint", "undeclared": "bigint"}
    )
    assert rows_of(compacted_df) == rows_of(df.drop("piece"))
    orphans = {
        warehouse.path(folder)
        for folder in (partitions["0"], partitions["1"], uncommitted)
    }
    assert set(maintenance.list_unreferenced_folders(warehouse)) == orphans
    assert all(Path(folder).is_dir() for folder in orphans)


def test_compaction_partitions_by_key_range_so_update_rewrites_one_folder(
    spark, location
):
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"t": {"id": "bigint", "version": "int"}})
    df = spark.range(250).selectExpr("id", "1 AS version", "id % 5 AS batch")
    batches = warehouse.write_split("t", df, "batch")
    warehouse.commit(changes={"t": TableChange(list(batches.values()))})

    assert maintenance.compact(warehouse, full_folder_rows=100) == {"t": 5}
    by_folder = warehouse.read("t").groupBy(
        extract_folder("_metadata.file_path").alias("folder")
    )
    key_ranges_df = by_folder.agg(F.min("id"), F.max("id"), count("*")).drop("folder")
    assert sorted(key_ranges_df.collect()) == [
        (0, 99, 100),
        (100, 199, 100),
        (200, 249, 50),
    ]
    assert maintenance.compact(warehouse, full_folder_rows=100) == {}
    update_df = spark.range(222, 223).withColumn("version", lit(2))
    change = Upsert(warehouse, "t", "id", col("version")).stage(update_df)
    assert warehouse.folder_rows(change.added).total() == 50


def test_compaction_by_explicit_key_splits_hot_keys_and_preserves_nulls(
    spark, location
):
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"t": {"id": "bigint", "code": "string"}})
    df = spark.range(10).selectExpr("id", "IF(id % 5 = 0, NULL, 'hot') AS code")
    for _ in range(3):
        warehouse.append("t", df)
    assert maintenance.compact(warehouse, 12, keys={"t": "code"}) == {"t": 3}
    assert sorted(warehouse.folder_rows(warehouse.folders("t")).values()) == [6, 12, 12]
    null_code_df = warehouse.read("t").filter("code IS NULL")
    assert (
        null_code_df.select(extract_folder("_metadata.file_path")).distinct().count()
        == 1
    )
    assert rows_of(warehouse.read("t")) == rows_of(df.union(df).union(df))


def test_iter_data_files_skips_markers_hidden_paths_and_empty_files(spark, tmp_path):
    folder = tmp_path / "_raw tables" / "sales"
    for name in (
        "day=1/a.parquet",
        "day=1/.a.crc",
        "_SUCCESS",
        "_spark_metadata/0",
        "empty",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("" if name == "empty" else "x")
    expected = [f"file:{folder}/day=1/a.parquet"]
    assert list(storage.iter_data_files(spark, f"{folder}/")) == expected
    assert list(storage.iter_data_files(spark, expected[0])) == expected


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_sql_is_scoped_to_warehouse_and_preserves_session_temp_views(spark, location):
    spark.range(7).createTempView("mine")
    first = Warehouse(spark, location)
    second = Warehouse(spark, f"{location} 2")
    first.replace({"mine": spark.range(1), "only_here": spark.range(2)})
    second.replace({"mine": spark.range(3)})
    results = [warehouse.sql("SELECT * FROM mine") for warehouse in (first, second)]
    with pytest.raises(AnalysisException, match="only_here"):
        second.sql("SELECT * FROM only_here")
    assert [df.count() for df in (*results, spark.table("mine"))] == [1, 3, 7]
    spark.catalog.dropTempView("mine")


def test_single_row_upsert_rewrites_one_folder_within_row_limit(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.create_if_absent({"t": {"id": "bigint", "version": "int"}})
    upsert = Upsert(warehouse, "t", "id", col("version"), folder_rows=1000)
    for df in (spark.range(20_000), spark.range(7777, 7778)):
        change = upsert.stage(df.withColumn("version", lit(warehouse.version)))
        warehouse.commit(changes={"t": change})
    assert (
        len(change.dropped) == 1 and warehouse.folder_rows(change.added).total() <= 1000
    )
    assert rows_of(warehouse.read("t").groupBy("version").count()) == [
        (1, 19_999),
        (2, 1),
    ]


def test_scratch_workspace_cleans_up_only_its_own_tables(spark):
    external_df = scratch.store(spark.range(2))
    with scratch.ScratchWorkspace() as workspace:
        small_df, large_df = workspace.store_apart(spark.range(5), "id < 2")
        files = [*small_df.inputFiles(), *workspace.store(external_df).inputFiles()]
        workspace.release(small_df)
        assert large_df.count() == 3
    assert (
        not any(storage.exists(spark, file) for file in files)
        and external_df.count() == 2
    )
