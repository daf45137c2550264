"""Check that every query with reference SQL exactly matches DuckDB on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_same_rows, connect_duckdb, write_tables
from tillwright.cli import get_all_queries
from tillwright.operators.skew import HOT_GROUP_ROWS

QUERIES = get_all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{name.upper()}_SQL", None)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, data_root, tmp_path_factory):
    """Yield the data directory and a future per selected query. Queries run concurrently to keep Spark busy."""
    session = spark.newSession()
    if request.param == "sample":
        folder = str(data_root / "sf0.001")
    elif request.param == "awkward":
        folder = write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )
        session.conf.set(HOT_GROUP_ROWS, "8")
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    else:
        folder = write_tables(
            tmp_path_factory.mktemp("empty"),
            dict.fromkeys(generate_edge_case_tables(seed=1), []),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]
    pool = ThreadPoolExecutor(max_workers=4)
    yield folder, {
        name: pool.submit(lambda query: query(session, folder).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(runs, name):
    folder, futures = runs
    result = futures[name].result()
    if get_reference_sql(name):
        assert_same_rows(
            result, connect_duckdb(folder).sql(get_reference_sql(name)).to_arrow_table()
        )
