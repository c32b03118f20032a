"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.compare import assert_results_equal, run_duckdb_query
from tickloom.plans.catalog import discover_queries
from tickloom.plans.statements import has_statement

QUERIES = discover_queries()

# Queries with a column whose exact value is unspecified: (column to exclude, reference SQL for the other columns).
PARTIAL_SQL_QUERIES = {
    "feed_ingest_job": ("ingestion_time", "published_ticks"),
    "encode_ticks": ("message", "republished_ticks"),
    "minute_trend": ("y", "minute_means"),
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_statement(name) or name in PARTIAL_SQL_QUERIES
]

# Halfway values may round in either direction.
ROUNDING_TOLERANCES = {"export_model": 1.1e-6}


def assert_query_matches_sql(spark, name, data_dir):
    excluded_column, sql_name = PARTIAL_SQL_QUERIES.get(name, (None, name))
    result = QUERIES[name](spark, data_dir)
    expected = run_duckdb_query(sql_name, data_dir)
    assert_results_equal(
        result.drop(excluded_column) if excluded_column else result,
        expected,
        ROUNDING_TOLERANCES.get(name, 1e-9),
    )
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_series_split(
    spark, odd_dir, short_spans, name
):
    assert assert_query_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
