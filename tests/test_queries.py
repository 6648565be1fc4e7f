"""Check each query that has a SQL equivalent against that SQL, on both sample and edge-case tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerloom.queries import (
    extraction,
    history,
    ingestion,
    insights,
    learning,
    quality,
    reports,
    sql,
    warehouse,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables

QUERIES = {
    name: function
    for module in (
        extraction,
        history,
        ingestion,
        insights,
        learning,
        quality,
        reports,
        warehouse,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in sql.sql_files()
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on small tables."""

    def compare(name: str) -> None:
        expected = run_sql(sql.statement(name), folder)
        assert_same_rows(
            QUERIES[name](spark, folder),
            expected,
            may_be_empty=Path(folder).name.startswith("odd"),
        )

    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(compare, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_anomaly_context_matches_reference_sql(spark, folder):
    explained_df = warehouse.explain_anomalies(spark, folder)
    assert_same_rows(
        explained_df.drop("explanation"),
        run_sql(sql.statement("anomaly_context"), folder),
    )
    assert explained_df.filter("contains(explanation, merchant) IS NOT TRUE").isEmpty()
