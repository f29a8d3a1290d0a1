"""Test that every query with a SQL reference implementation returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridmorrow.cli import discover_queries
from gridmorrow.plans import sql
from tests.support import assert_same_rows, sample_data_folder, connect_duckdb

QUERIES = discover_queries()
FLEET_CASES = [("fleet", name) for name in sorted(sql.names() & QUERIES.keys())]
SAMPLE_CASES = [
    ("sf0.01", name)
    for name in (
        "build_features",
        "build_mart",
        "champion_registry",
        "check_payloads",
        "ks_drift",
        "metrics_report",
        "stream_journal",
    )
]


@pytest.fixture(scope="module")
def folders(fleet):
    return {"fleet": fleet, "sf0.01": sample_data_folder("sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected queries to a thread pool up front, since planning dominates runtime on small data."""

    def run_query(data, name):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), FLEET_CASES + SAMPLE_CASES)
def test_query_matches_reference_sql(results, folders, data, name):
    expected = (
        connect_duckdb(folders[data])
        .sql(sql.build_standalone_query(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results[data, name].result(), expected)
