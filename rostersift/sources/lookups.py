"""Key lookups in Parquet files via predicate pushdown, at a cost proportional to the key count.

The keys are sorted and split into chunks small enough for Parquet to check each value against its
page statistics. The chunks form the leaves of a balanced search tree that is pushed down as a
single predicate. Files sorted by key therefore need about one page read per key, and each row
group or row is compared only with the chunks in its own range.

Pruning is skipped when there are more keys than pages, since every page would be read anyway.
The keys are collected to the driver, subject to the same row limit as a broadcast join.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.operators.keyed import get_max_broadcast_rows, skew_join
from rostersift.sources import filesystem

# Lookups read whole pages, so use pages 80 times smaller than Parquet's default.
PAGE_ROWS = 256
KEYS_PER_CHUNK = 32
# Each scan's predicate must stay small enough to plan and compile quickly.
CHUNKS_PER_SCAN = 128
IN_FILTER_THRESHOLD_CONF_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

# Up to this many pages, a full scan is faster than pruning.
_SMALL_TABLE_PAGES = 256

Key = tuple[int | bytes, ...]


def near(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a pruned scan with a superset of the ``matching`` rows, for callers that join anyway."""
    return _build_pruned_scan(df, *_collect_key_prefixes(df, keys_df))


def matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a Parquet scan on all columns of ``keys_df``, which must be integers or strings."""
    columns, keys = _collect_key_prefixes(df, keys_df)
    df = _build_pruned_scan(df, columns, keys)
    distinct_keys_df = keys_df.dropna().distinct()
    if columns == keys_df.columns:
        return df.join(F.broadcast(distinct_keys_df), columns, "left_semi")
    return skew_join(df, distinct_keys_df, keys_df.columns, "left_semi")


def _collect_key_prefixes(
    df: DataFrame, keys_df: DataFrame
) -> tuple[list[str], list[Key]]:
    """Return the longest column prefix worth pushing down, and its sorted distinct values."""
    page_count = filesystem.estimate_row_count(df) // PAGE_ROWS
    max_keys = min(page_count, get_max_broadcast_rows(df.sparkSession))
    longest_prefix = [], []
    if page_count <= _SMALL_TABLE_PAGES or max_keys < 1:
        return longest_prefix
    # Cast strings to binary so that invalid UTF-8 is collected unchanged.
    binary_casts = {
        name: F.col(name).cast("binary")
        for name, dtype in keys_df.dtypes
        if dtype == "string"
    }
    encoded_keys_df = keys_df.dropna().withColumns(binary_casts)
    for columns in itertools.accumulate([name] for name in keys_df.columns):
        keys = encoded_keys_df.select(columns).distinct().limit(max_keys + 1).toArrow()
        if len(keys) > max_keys:
            break
        longest_prefix = columns, sorted(zip(*keys.to_pydict().values()))
    return longest_prefix


def _build_pruned_scan(df: DataFrame, columns: list[str], keys: list[Key]) -> DataFrame:
    if not columns:
        return df
    if not keys:
        return df.limit(0)
    # Parquet checks an IN list longer than this threshold only by its min and max values.
    max_chunk_size = max(
        min(
            KEYS_PER_CHUNK, int(df.sparkSession.conf.get(IN_FILTER_THRESHOLD_CONF_KEY))
        ),
        1,
    )
    # Per-column IN lists match the cross product of their values, so keep chunks as small as possible.
    chunk_size = min(math.ceil(len(keys) / CHUNKS_PER_SCAN), max_chunk_size)
    quoted_columns = [f"`{name}`" for name in columns]
    key_schema = df.select(columns).schema

    def build_scan(key_batch: Sequence[Key]) -> DataFrame:
        # The range filter excludes cross-product matches that another scan may also return.
        bounds = (
            F.expr(f"struct({', '.join(map(_to_sql_literal, key_batch[i]))})")
            for i in (0, -1)
        )
        in_range = F.struct(*columns).between(
            *(bound.cast(key_schema) for bound in bounds)
        )
        return df.filter(
            F.expr(_build_key_predicate(quoted_columns, key_batch, chunk_size))
            & in_range
        )

    scans = map(build_scan, itertools.batched(keys, chunk_size * CHUNKS_PER_SCAN))
    return reduce(DataFrame.union, scans)


def _build_key_predicate(
    columns: list[str], keys: Sequence[Key], chunk_size: int
) -> str:
    """Build the predicate as SQL, since the Column API takes seconds for thousands of values."""
    if len(keys) <= chunk_size:
        in_lists = (
            ", ".join(map(_to_sql_literal, dict.fromkeys(values)))
            for values in zip(*keys)
        )
        return " AND ".join(
            f"{name} IN ({values})" for name, values in zip(columns, in_lists)
        )
    mid = len(keys) // 2
    # Split on the first column that varies across these keys, since they are sorted by it.
    col_idx = next(i for i in range(len(columns)) if keys[0][i] != keys[-1][i])
    lower = _build_key_predicate(columns, keys[:mid], chunk_size)
    upper = _build_key_predicate(columns, keys[mid:], chunk_size)
    return (
        f"{columns[col_idx]} <= {_to_sql_literal(keys[mid - 1][col_idx])} AND ({lower})"
        f" OR {columns[col_idx]} >= {_to_sql_literal(keys[mid][col_idx])} AND ({upper})"
    )


def _to_sql_literal(value: int | bytes) -> str:
    # Hex-encode strings to prevent SQL injection.
    return (
        f"CAST(X'{value.hex()}' AS STRING)"
        if isinstance(value, bytes)
        else f"{value:d}"
    )
