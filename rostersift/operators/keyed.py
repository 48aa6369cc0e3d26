"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_SETTING = "spark.rostersift.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step depends on the join's partitioning. Neither holds for a join next to an aggregation on the
    same keys, and a join on ``account_id`` would even keep the whole account in one task for every
    finer grouping downstream. Adding a derived join key gives the join its own partitioning, which
    avoids both problems. A side that Spark measures as small is still broadcast.

    For left outer, semi and anti joins, pass the potentially skewed side as ``left``.
    """
    # Cast to string before hashing so that int and bigint keys still match.
    derived_key = F.expr(f"hash(CAST(`{keys[0]}` AS STRING))")
    left, right = (df.withColumn("_own_key", derived_key) for df in (left, right))
    return left.join(right, [*keys, "_own_key"], how).drop("_own_key")


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast through the driver."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast limit."""
    return row_count <= get_max_broadcast_rows(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within the limit.

    AQE makes the same choice, but only after shuffling the other side, which is expensive when that
    side has large text columns. Above the limit, the join shuffles as usual.
    """
    return F.broadcast(df) if can_broadcast(df.sparkSession, df.count()) else df


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``ordinal``.

    For a ``limit`` of up to 1,000, Spark also applies the limit before the shuffle, so each task
    emits at most that many rows for a hot key.
    """
    ordinal = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ordinal", ordinal).filter(F.col("ordinal") <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key."""
    return top_per_key(df, keys, order, 1).drop("ordinal")


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return top_per_key(df, keys, [F.desc(order)], 1).drop("ordinal")
