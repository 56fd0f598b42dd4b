"""Test the physical plan properties that jobs need to scale to very large tables."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from starclean.catalog import QUERIES
from starclean.operators.constraints import check, count_violations, not_null
from starclean.operators.dedup import drop_copies, deduplicate_by_key
from starclean.operators.impute import fill_from_history, get_last_known_values
from starclean.operators.lookup import lookup_where, filter_by_keys
from starclean.plans.store import queries as store_queries
from starclean.plans.store import star
from starclean.sources.tables import repartition_if_few_row_groups
from tests.support import get_explain_output, settings

END_TO_END_JOBS = [
    "shop_star_refresh",
    "store_star_from_csv",
    "transactions_quality_report",
    "quality_scorecard",
    "order_corrections_upsert",
]

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture every DataFrame that is checkpointed or written during the test."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_writer_init = DataFrameWriter.__init__

    def record_checkpoint(df):
        dfs.append(df)
        return original_checkpoint(df)

    def record_write(writer, df):
        dfs.append(df)
        original_writer_init(writer, df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return dfs


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_jobs_fit_jit_limit_and_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, computed, name
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = QUERIES[name](spark, sample_dir)
        plans = "".join(get_explain_output(df) for df in [*computed, result_df])
        codegen = "".join(
            get_explain_output(df, "codegen") for df in [*computed, result_df]
        )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plans
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "store_dim_date",
            {"line_no", "sale_id", "sale_date", "quantity", "unit_price"},
        ),
        ("load_delay", {"line_no", "order_date", "load_timestamp"}),
        ("label_mapping_audit", {"gender", "payment_method", "order_status"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, name, columns):
    plan = get_explain_output(QUERIES[name](spark, sample_dir), "formatted")
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_quality_report_scans_source_once(spark, sample_dir, computed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = QUERIES["transactions_quality_report"](spark, sample_dir)
        plans = "".join(get_explain_output(df) for df in [*computed, result_df])
    assert plans.count("FileScan parquet") == 1


def test_guarded_refresh_builds_only_after_previous_publish_attempt(
    spark, sample_dir, monkeypatch
):
    steps = Mock(
        build=Mock(wraps=star.prepare_refresh),
        publish=Mock(wraps=store_queries.publish),
    )
    monkeypatch.setattr(star, "prepare_refresh", steps.build)
    monkeypatch.setattr(store_queries, "publish", steps.publish)
    attempts = (
        store_queries.guarded_refresh(spark, sample_dir).orderBy("attempt").collect()
    )
    assert [name for name, *_ in steps.method_calls] == ["build", "publish"] * 3
    assert [attempt.published for attempt in attempts] == [True, False, True]


def test_feed_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_explain_output(QUERIES["scan_csv_text"](spark, sample_dir), "formatted")
    assert "EqualTo(feed,store)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "operator", [drop_copies, lambda df: deduplicate_by_key(df, "key")]
)
def test_deduplication_partially_aggregates_before_single_shuffle(spark, operator):
    df = spark.range(100).selectExpr(
        "id AS line_no", "id % 3 AS key", "string(id % 2) AS note"
    )
    _, before_shuffle = get_explain_output(operator(df)).split("Exchange")
    assert "partial_" in before_shuffle


def test_filter_by_keys_broadcasts_small_batch_without_shuffle(spark):
    plan = get_explain_output(filter_by_keys(spark.range(10**12), spark.range(100)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_imputation_keeps_partitions_balanced_with_skewed_key(spark, as_if_large):
    df = spark.range(0, 24_000, 1, 8).selectExpr(
        "id AS line_no",
        "IF(id % 3 = 0, 0, id) AS key",
        "IF(id < 10, 'known', NULL) AS mail",
    )
    history_df = get_last_known_values(df, "key", ["mail"])
    filled_df = fill_from_history(df, history_df, "key", {"mail": "mail"})
    rows = filled_df.select("mail", spark_partition_id()).collect()
    assert Counter(mail for mail, _ in rows) == {"known": 8006, "Unknown": 15_994}
    assert max(Counter(partition for _, partition in rows).values()) < 24_000 / 5


@pytest.mark.parametrize("is_one_file", [True, False])
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, is_one_file
):
    cores = spark.sparkContext.defaultParallelism
    location = str(tmp_path / "a table")
    spark.range(0, 40_000, 1, 1 if is_one_file else cores).write.parquet(location)
    plan = get_explain_output(
        repartition_if_few_row_groups(spark.read.parquet(location), location)
    )
    assert ("Exchange" in plan) == (is_one_file and cores > 1)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_conditional_lookup_fills_same_rows_with_and_without_broadcast(
    spark, threshold
):
    df = spark.range(3).selectExpr("id AS line_no", "0L AS key")
    lookup_df = spark.range(1).selectExpr("id AS key", "'x' AS value")
    condition = "nullif(line_no, 2) = 0"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        rows = lookup_where(df, lookup_df, ["key"], expr(condition)).collect()
    assert {row.line_no: row.value for row in rows} == {0: "x", 1: None, 2: None}


def test_row_level_constraints_do_not_explode_rows(spark):
    rules = {"small": check("t", "id < 5"), "known": not_null("t", "id")}
    counts_df = count_violations({"t": spark.range(7)}, rules)
    assert "inline(array" not in get_explain_output(counts_df)
    assert dict(counts_df.drop("passed").collect()) == {"small": 2, "known": 0}
