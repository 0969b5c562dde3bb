"""Tests that every named query matches its reference SQL, if it has any, and runs on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import discover_queries
from ledgerloom.sql import load_expected_sql
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.folders import write_data_folder
from tests.support.settings import LARGE_CLUSTER_CONF, settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case's rows. Planning dominates small queries, so they run concurrently."""

    def run_query(ledger, name):
        session = spark.newSession()
        with settings(session, LARGE_CLUSTER_CONF if ledger == "awkward" else {}):
            return collect_rows(QUERIES[name](session, folders[ledger]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["ledger"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("ledger", ["sample", "awkward"])
def test_query_matches_reference_sql(results, folders, ledger, name):
    expected = run_sql(load_expected_sql(QUERIES[name]), folders[ledger])
    rows = results[ledger, name].result()

    assert expected, "the data should give the query something to return"
    assert_same_rows(rows, expected)
    assert list(rows[0]) == list(expected[0])


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("ledger", ["empty"])
def test_query_runs_on_empty_tables(results, folders, ledger, name):
    statement = load_expected_sql(QUERIES[name])

    assert_same_rows(
        results[ledger, name].result(),
        run_sql(statement, folders[ledger]) if statement else [],
    )
