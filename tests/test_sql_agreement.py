"""Check that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import duckdb
import pytest

from rostersift.plans import (
    attempts_sql,
    crawls_sql,
    exports_sql,
    inbox_sql,
    ledger_sql,
    pages_sql,
    streams_sql,
)
from rostersift.plans.catalog import get_named_queries
from rostersift.schemas import TABLE_SCHEMAS
from tests.support.frames import to_multiset

QUERIES = get_named_queries()
MODULES = (
    attempts_sql,
    crawls_sql,
    exports_sql,
    inbox_sql,
    ledger_sql,
    pages_sql,
    streams_sql,
)
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in MODULES
    if hasattr(module, name.upper())
}


def assert_matches_duckdb(spark, query_name, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        relation = connection.sql(SQL_STATEMENTS[query_name])
        expected_columns = relation.columns
        expected_rows = to_multiset(relation.fetchall())
    result_df = QUERIES[query_name](spark, data_dir)
    assert expected_rows, "the tables should give the query something to find"
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == expected_rows


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_duckdb_on_sample_tables(spark, sample_dir, name):
    assert_matches_duckdb(spark, name, sample_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_duckdb_on_edge_cases_with_hot_keys_split_into_blocks(
    spark, odd_dir, small_blocks, name
):
    assert_matches_duckdb(spark, name, odd_dir)
