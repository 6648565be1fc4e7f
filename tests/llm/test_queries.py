"""Check that corpus queries expressible in SQL return the same rows as their reference SQL."""

import pytest

from ledgerloom.llm import queries, sql
from tests.comparison import assert_same_rows, run_sql

EXACT_QUERIES = (
    queries.benchmark_contamination,
    queries.collocations,
    queries.filter_interactions,
    queries.repeated_lines,
    queries.url_verdicts,
)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_sql(sql.statement(query.__name__), data_dir)
    )
