"""Check that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rostersift.llm import queries, queries_sql
from tests.support.frames import to_multiset


def assert_matches_duckdb(result_df, sql, data_dir, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_near_duplicates_match_duckdb(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_duckdb(
        result_df, queries_sql.NEAR_DUPLICATES, sample_dir, "documents"
    )


def test_warc_round_trip_matches_duckdb_with_and_without_revisits(spark, tmp_path):
    html = ["é" * 500, "x" * 999, None, ""] * 3
    pages = pa.table(
        {"page_id": range(len(html)), "url": ["u"] * len(html), "html": html}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_duckdb(result_df, queries_sql.WARC_ROUND_TRIP, tmp_path, "pages")


def test_benchmark_search_matches_duckdb(spark, sample_dir):
    result_df = queries.benchmark_search(spark, sample_dir)
    assert_matches_duckdb(
        result_df, queries_sql.BENCHMARK_SEARCH, sample_dir, "documents", "benchmark"
    )


def test_passage_deduplication_matches_duckdb(spark, sample_dir):
    result_df = queries.deduplicate_passages(spark, sample_dir)
    assert_matches_duckdb(
        result_df, queries_sql.DEDUPLICATED_PASSAGES, sample_dir, "documents"
    )
