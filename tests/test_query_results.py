"""Compare query results with their DuckDB reference SQL, falling back to a Python reference."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from normalform.cli import get_available_queries
from tests import expected_rows
from tests.support import SPARK_CONF_BY_DATA_DIR, assert_matches_sql, assert_same_rows

QUERIES = get_available_queries()


def get_reference_sql(name):
    module_name = QUERIES[name].__module__.rpartition(".")[0] + ".duckdb_sql"
    module = importlib.util.find_spec(module_name) and importlib.import_module(
        module_name
    )
    return getattr(module, name.upper(), None)


def compare(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, data_dir, sql)
    else:
        assert_same_rows(result_df, getattr(expected_rows, name)(data_dir))


@pytest.fixture(scope="module", params=list(SPARK_CONF_BY_DATA_DIR))
def comparisons(request, spark):
    """Run a data directory's selected comparisons concurrently, since each mostly waits."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SPARK_CONF_BY_DATA_DIR[request.param].items():
        session.conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name, session, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if get_reference_sql(n) or hasattr(expected_rows, n)]
)
def test_query_matches_reference(comparisons, name):
    comparisons[name].result()
