"""Tests that approximate queries stay within their error bounds on sample and edge-case data."""

import math

import pytest

from starclean.plans.profiling import expected_sql as profiling_sql
from starclean.plans.profiling.queries import (
    frequent_values_approx,
    profile_distinct_approx,
)
from starclean.plans.transactions.expected_sql import REGULAR_AMOUNTS
from starclean.plans.transactions.queries import iqr_bounds_approx
from tests.awkward import make_edge_case_tables
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("larger_sample_dir")
    return write_tables(
        tmp_path_factory.mktemp("estimates"), **make_edge_case_tables(seed=7)
    )


def query_exact_result(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_quartile_rank_error_is_within_tolerance(spark, data_dir):
    amounts = sorted(
        amount for (amount,) in query_exact_result(data_dir, REGULAR_AMOUNTS)
    )
    result = iqr_bounds_approx(spark, data_dir).first()
    n = len(amounts)
    assert result.value_count == n
    for quartile, probability in ((result.q1, 0.25), (result.q3, 0.75)):
        min_rank = math.floor((probability - 0.001) * n)
        max_rank = math.ceil((probability + 0.001) * n + 1)
        assert amounts[min_rank - 1] <= quartile <= amounts[max_rank - 1]
    iqr_margin = 1.5 * (result.q3 - result.q1)
    fences = result.lower_fence, result.upper_fence
    assert fences == pytest.approx((result.q1 - iqr_margin, result.q3 + iqr_margin))
    assert result.outlier_rows == sum(
        not fences[0] <= amount <= fences[1] for amount in amounts
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts = dict(query_exact_result(data_dir, profiling_sql.PROFILE_DISTINCT))
    estimates_df = profile_distinct_approx(spark, data_dir).drop("non_null_count")
    assert dict(estimates_df.collect()) == pytest.approx(counts, rel=0.05)


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    rows = frequent_values_approx(spark, data_dir).collect()
    for column in ("customer_id", "customer_email", "province"):
        count_query = f"SELECT {column}, count(*) FROM web_transactions GROUP BY ALL"
        counts = dict(query_exact_result(data_dir, count_query))
        total = sum(counts.values())
        counts.pop(None, None)
        estimates = {
            row.raw_value: row.approx_count for row in rows if row.column_name == column
        }
        assert estimates.keys() >= {
            value for value in counts if counts[value] >= total / 100
        }
        assert estimates.keys() <= {
            value for value in counts if counts[value] >= total / 200
        }
        assert all(
            abs(estimates[value] - counts[value]) <= total / 200 for value in estimates
        )
