"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from camtally.catalog import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERIES_WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]

# One representative query for each lookup join pattern.
QUERIES_WITH_JOINS = [
    "top_items_report",
    "staff_top_items",
    "weekly_rank_changes",
    "top_items_incremental",
    "orphan_detections",
    "orphan_location_suggestions",
    "dedup_store_size",
    "stream_location_refresh",
]


def assert_query_matches_sql(spark, name, folder):
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, folder), query.sql, folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_query_matches_sql(spark, name, sample_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_folder, name):
    assert_query_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_folder, no_broadcast, name
):
    assert_query_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_query_matches_sql(spark, name, empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name].run(spark, empty_folder).collect() == []
