"""Test table operators against reference results, mostly on the large-table code paths."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starclean.operators import constraints, lookup, outliers, profile, sketches
from starclean.operators.columns import add_missing_columns
from starclean.operators.components import cluster_by_shared_value
from starclean.operators.dedup import drop_copies, deduplicate_by_key, get_latest_values
from starclean.operators.dimensions import build_coded_dimension
from starclean.operators.impute import fill_from_history, get_last_known_values
from starclean.operators.numbering import with_row_number
from starclean.operators.quantiles import compute_frequency_distribution, quartiles
from tests.support import sort_rows, rows_of, settings, table

AMOUNT_TYPE = "decimal(30,2)"


def test_deduplicate_by_key_keeps_first_row_intact(spark):
    rows = [(5, "a", "later"), (2, "a", None), (9, None, "x"), (7, None, "y")]
    deduped_df = deduplicate_by_key(
        table(spark, rows, line_no="bigint", key="string", note="string"), "key"
    )
    assert set(rows_of(deduped_df)) == {("a", 2, None, 2), (None, 7, "y", 2)}


def test_drop_copies_treats_nulls_as_equal_but_distinct_from_empty_strings(spark):
    df = table(spark, [(1, None), (2, ""), (3, None)], line_no="bigint", note="string")
    assert set(rows_of(drop_copies(df))) == {(None, 1, 2), ("", 2, 1)}


def test_row_hash_distinguishes_near_duplicate_rows(spark):
    timestamp = "2026-03-08T02:30:00"
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    pairs += [("a", '","'), (None, None)]
    values = [
        (*pair, time) for pair in pairs for time in (timestamp, f"{timestamp}.000001")
    ] * 2
    rows = [(line_no, "kept", *row) for line_no, row in enumerate(values)]
    schema = {"kept": "string", "a": "string", "b": "string", "time": "timestamp_ntz"}
    deduped_df = drop_copies(
        table(spark, rows, line_no="bigint", **schema), keep=["kept"]
    )
    assert set(rows_of(deduped_df)) == {("kept", line_no, 2) for line_no in range(16)}


def test_get_latest_values_fills_nulls_from_older_rows(spark):
    versions = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("b", 1, "x"),
        ("b", 2, ""),
        ("c", 1, None),
    ]
    df = table(spark, versions, key="string", time="int", note="string")
    latest_df = get_latest_values(
        df, ["key"], [col("time")], filled=["time"], sparse=["note"]
    )
    assert rows_of(latest_df) == [("a", 2, "x", 2), ("b", 2, "", 2), ("c", 1, None, 1)]


def test_add_missing_columns_applies_defaults_and_preserves_nulls(spark):
    df = table(spark, [(None,)], discount="int")
    schema = {"discount": "int", "tax": "int", "note": "string"}
    assert rows_of(add_missing_columns(df, schema, {"discount": 0, "tax": 7})) == [
        (None, 7, None)
    ]


def test_row_numbers_are_contiguous_across_partitions_with_skewed_keys(
    spark, as_if_large
):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, 500, id * 7 % 1000) AS key", "id")
    numbered_df = with_row_number(df, ["key", "id"], "n", after=10)
    rows = sorted(numbered_df.withColumn("task", spark_partition_id()).collect())
    assert [row.n for row in rows] == list(range(11, 9011))
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_dimension_codes_extend_past_three_digits(spark):
    codes = dict(
        build_coded_dimension(
            spark.range(1, 1001), ["id"], "code", "PROD-%03d"
        ).collect()
    )
    assert (codes["PROD-001"], codes["PROD-999"], codes["PROD-1000"]) == (1, 999, 1000)


def test_lookup_matches_left_join_and_balances_skewed_and_null_keys(spark, as_if_large):
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(24_000).selectExpr(key_expr, "id AS line_no")
    names_df = spark.range(0, 24_000, 2).selectExpr(
        "int(id) AS key", "string(id) AS name"
    )
    joined_df = lookup.lookup(df, names_df, ["key"])
    assert rows_of(joined_df) == rows_of(df.join(names_df, "key", "left"))
    partition_sizes = Counter(
        partition for (partition,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 24_000 / 5


def test_lookup_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 10_000)
    narrow_df, wide_df = (
        spark.range(10).withColumn("name", lit("x" * n)) for n in (5, 2000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        assert lookup.fits_broadcast(narrow_df)
        assert not lookup.fits_broadcast(wide_df)
        assert not lookup.fits_broadcast(spark.range(10_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30KB"}):
        assert lookup.fits_broadcast(wide_df)
        assert not lookup.fits_broadcast(spark.range(10_000))


def test_imputation_uses_last_known_value_even_from_a_later_row(spark, as_if_large):
    rows = [
        (1, "c", "a"),
        (2, "c", None),
        (3, "c", "b"),
        (4, None, "z"),
        (5, None, None),
    ]
    df = table(spark, rows, line_no="bigint", key="string", mail="string")
    history_df = get_last_known_values(df, "key", ["mail"])
    filled_df = fill_from_history(df, history_df, "key", {"mail": "mail"})
    assert rows_of(filled_df.select("line_no", "mail", "mail_impute_flag")) == [
        (1, "a", "Original"),
        (2, "b", "Mapped_From_History"),
        (3, "b", "Original"),
        (4, "z", "Original"),
        (5, "Unknown", "Unknown_Placeholder"),
    ]


def test_quartiles_match_numpy_across_range_partitions(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        size: [rng.choice([7, rng.randrange(-999, 9999)]) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 50, 2001)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    freq_df = compute_frequency_distribution(
        table(spark, rows, size_group="int", x=AMOUNT_TYPE), "x", ["size_group"]
    )
    actual = {
        size: stats for size, *stats in rows_of(quartiles(freq_df, ["size_group"]))
    }
    assert actual == {
        size: pytest.approx([size, *np.quantile(values, [0.25, 0.5, 0.75])])
        for size, values in groups.items()
    }


def test_quartiles_interpolate_across_partition_boundaries(spark, as_if_large):
    fences_df = outliers.compute_exact_fences(
        table(spark, [(1,), (2,), (3,), (10,)], x=AMOUNT_TYPE), "x"
    )
    assert rows_of(fences_df) == [(4, 1.75, 2.5, 4.75, 3.0, -2.75, 9.25)]


def test_capping_skips_exempt_rows_and_nulls(spark):
    rows = [(1, False), (2, None), (3, False), (10, False), (None, False), (99, True)]
    capped_df = outliers.cap_to_fences(
        table(spark, rows, x=AMOUNT_TYPE, y="boolean"), "x", col("y")
    )
    assert set(rows_of(capped_df.select("x_before_cap", "x", "is_outlier"))) == {
        *((x, x, False) for x in (1, 2, 3, None, 99)),
        (10, 9.25, True),
    }


def test_small_negative_value_is_clamped_to_zero_without_outlier_flag(spark):
    df = table(spark, [(-1,), (2,), (4,), (6,)], x=AMOUNT_TYPE)
    capped_df = outliers.cap_to_fences(df, "x", lit(False)).filter("x_before_cap < 0")
    assert rows_of(capped_df.select("x", "is_outlier")) == [(0, False)]


def test_fences_preserve_precision_for_very_large_amounts(spark):
    df = table(spark, [(Decimal("0.01"),), (Decimal(10**27),)], x=AMOUNT_TYPE)
    upper_fence = outliers.compute_exact_fences(df, "x").first().upper_fence
    assert upper_fence == Decimal("1499999999999999999999999999.995")


def test_stddev_is_numerically_stable_with_large_mean(spark):
    values = [Decimal("999999990.25") + offset for offset in (0, 1, 1, 5)]
    df = table(
        spark, [(value, None) for value in values], x="decimal(15,6)", y="decimal(15,6)"
    )
    x_stats, y_stats = rows_of(
        profile.describe_numeric_columns(df, {"x": col("x"), "y": col("y")})
    )
    assert x_stats[3] == pytest.approx(float(statistics.stdev(values)), rel=1e-12)
    assert y_stats == ("y", 0, *[None] * 7)


def test_constraints_count_each_violating_row(spark):
    sales = [(1, "a", 5), (1, "b", -1), (1, "b", None), (None, None, 0), (None, "a", 1)]
    tables = {
        "sales": table(spark, sales, id="int", shop="string", quantity="int"),
        "shops": table(spark, [("a",), ("a",), (None,)], code="string"),
    }
    rules = {
        "key": constraints.primary_key("sales", "id"),
        "pair": constraints.unique("sales", "id", "shop"),
        "shop": constraints.foreign_key("sales", "shop", "shops", "code"),
        "positive": constraints.check("sales", "quantity > 0"),
        "filled": constraints.not_null("sales", "shop", "quantity"),
        "small": constraints.check("sales", "quantity < 100"),
    }
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_constraints(tables, rules)
    assert exc_info.value.violations == {
        "key": 4,
        "pair": 1,
        "shop": 2,
        "positive": 2,
        "filled": 2,
    }
    constraints.enforce_constraints(tables, {"small": rules["small"]})


def clusters_by_brute_force(pairs):
    groups = {member: {member} for member, _ in pairs if member is not None}
    for a, value_a in pairs:
        for b, value_b in pairs:
            if (
                None not in (a, b, value_a)
                and value_a == value_b
                and groups[a] is not groups[b]
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (member, min(group), len(group)) for member, group in groups.items()
    )


def test_clustering_handles_long_chains_and_high_degree_nodes(spark, as_if_large):
    rng = random.Random(11)
    chain = [f"c{n:03}" for n in rng.sample(range(60), 60)]
    pairs = [
        (member, f"link{n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(f"h{n}", "hub") for n in range(100)] * 2
    pairs += [(member, f"own{n}") for n in range(30) for member in ("z", f"s{n}")]
    pairs += [("alone", None), ("apart", None), (None, "hub"), (None, "link0")]
    df = table(spark, pairs, member="string", value="string")
    clusters_df = cluster_by_shared_value(df, "member", "value")
    assert rows_of(clusters_df) == clusters_by_brute_force(pairs)


def test_distinct_estimates_stay_within_five_percent(spark):
    columns = {
        "many": "string(id)",
        "some": "string(id % 3000)",
        "blank": "''",
        "no": "string(NULL)",
    }
    df = spark.range(300_000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    assert rows_of(sketches.estimate_distinct(df, list(columns))) == [
        ("blank", 300_000, 1),
        ("many", 300_000, pytest.approx(300_000, rel=0.05)),
        ("no", 0, 0),
        ("some", 300_000, pytest.approx(3000, rel=0.05)),
    ]
    assert rows_of(sketches.estimate_distinct(df.filter("no = ''"), ["many"])) == [
        ("many", 0, 0)
    ]


def test_frequent_values_include_one_percent_and_exclude_below_half_percent(spark):
    value_expr = """CASE WHEN id % 1000 < 10 THEN '' WHEN id % 1000 < 14 THEN 'rare'
                    WHEN id % 1000 < 314 THEN 'hot' WHEN id % 1000 < 400 THEN NULL
                    ELSE string(id) END AS value"""
    df = spark.range(200_000).selectExpr(value_expr)
    assert rows_of(sketches.estimate_frequent_values(df, ["value"])) == [
        ("value", "", pytest.approx(2000, abs=1000), 200_000),
        ("value", "hot", pytest.approx(60_000, abs=1000), 200_000),
    ]
    assert sketches.estimate_frequent_values(df.filter("id < 0"), ["value"]).isEmpty()


def test_approx_fences_bound_rank_error_and_count_outliers_exactly(spark):
    values = np.arange(50_000) ** 4
    df = spark.range(50_000).selectExpr(
        f"CAST(id * id * id * id AS {AMOUNT_TYPE}) AS x"
    )
    result = outliers.compute_approx_fences(df, "x").first()
    assert values[12_450] <= float(result.q1) <= values[12_550]
    assert values[37_450] <= float(result.q3) <= values[37_550]
    assert result.outlier_rows == np.sum(values > float(result.upper_fence)) > 0
    empty_result = outliers.compute_approx_fences(df.filter("x < 0"), "x").first()
    assert (empty_result.value_count, empty_result.outlier_rows, empty_result.q1) == (
        0,
        0,
        None,
    )
