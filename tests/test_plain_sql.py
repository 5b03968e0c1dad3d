"""Check that each query with a plain SQL definition matches that SQL's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import getmodule

import pytest

from farehouse import Warehouse, build
from farehouse.plain_sql import build_sql, find_sql_files
from farehouse.plans import queries as jobs
from farehouse.plans.warehouse import OPTIONAL_TABLES
from farehouse.reports import queries as reports
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb


def get_module_functions(module) -> dict:
    candidates = {
        name: getattr(module, name, None) for name in sorted(find_sql_files())
    }
    return {
        name: func for name, func in candidates.items() if getmodule(func) is module
    }


REPORTS = get_module_functions(reports)
QUERIES = {**get_module_functions(jobs), **REPORTS}


def submit_queries_concurrently(
    spark, request, queries: dict, path: str
) -> Iterator[dict[str, Future]]:
    """Submit the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_names = {item.callspec.params["name"] for item in tests}
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query=query: query(spark, path).toArrow())
        for name, query in queries.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def from_raw(spark, request, data_dir):
    yield from submit_queries_concurrently(spark, request, QUERIES, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_raw_tables_matches_sql(from_raw, data_dir, name):
    assert_frames_equal(
        from_raw[name].result(), fetch_arrow(open_duckdb(data_dir), build_sql(name))
    )


@pytest.fixture(scope="module")
def built(spark, medium_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    warehouse.import_raw(medium_dir)
    build(warehouse)
    warehouse.refresh(*OPTIONAL_TABLES)
    return warehouse


@pytest.fixture(scope="module")
def from_warehouse(spark, request, built):
    yield from submit_queries_concurrently(spark, request, REPORTS, built.root)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_built_warehouse_matches_sql(from_warehouse, medium_dir, name):
    assert_frames_equal(
        from_warehouse[name].result(),
        fetch_arrow(open_duckdb(medium_dir), build_sql(name)),
    )


@pytest.mark.parametrize(
    "name", ["dim_date", "dim_payment", "fact_trips", "hourly_borough_demand"]
)
def test_materialized_table_matches_sql(built, medium_dir, name):
    assert_frames_equal(
        built[name], fetch_arrow(open_duckdb(medium_dir), build_sql(name))
    )
