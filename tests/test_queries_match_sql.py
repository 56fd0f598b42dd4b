"""Test catalog queries against their DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from starclean.catalog import QUERIES
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    paths_of_large_tables,
    write_multi_file_tables,
    write_tables,
)


def find_expected_sql(name):
    """Return the query's SQL constant from its package's expected_sql module, or None."""
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(
        importlib.import_module(f"{package}.expected_sql"), name.upper(), None
    )


CASES = {
    name: (query, find_expected_sql(name))
    for name, query in QUERIES.items()
    if find_expected_sql(name)
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_large", "empty"]
)
def data_dir(request, spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    elif request.param == "awkward":
        yield write_tables(directory, **make_edge_case_tables(seed=1))
    elif request.param == "awkward_as_if_large":
        with paths_of_large_tables(spark):
            yield write_multi_file_tables(directory, **make_edge_case_tables(seed=6))
    else:
        yield write_tables(directory)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently as each is too small to use all cores."""

    def run_query(name):
        df = CASES[name][0](spark, data_dir)
        return df.columns, df.collect()

    items = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(name, data_dir, results):
    assert_matches_sql(*results[name].result(), data_dir, CASES[name][1])
