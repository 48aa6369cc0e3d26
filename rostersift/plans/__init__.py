"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it end to end and writes its output to the shared scratch directory.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
