"""Skew-tolerant window functions: row numbers, running totals and previous/next values per key.

A window sorts each key in a single task, so this module splits hot keys into blocks of consecutive
rows. The window runs within each block, and one summary row per block propagates totals and
previous/next values across block boundaries. The result is identical to that of a plain window.

``order`` is always a list of ascending columns, nulls first, that is unique within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rostersift.sources.scratch import materialize

MIN_BLOCK_ROWS_SETTING = "spark.rostersift.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000
# Using many blocks per shuffle partition keeps hash partitioning balanced.
BLOCKS_PER_PARTITION = 16
MAX_SPLIT_POINTS = 16_384
SAMPLES_PER_BLOCK = 25


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``ordinal``, a 1-based row number within each key. The input is computed only once."""
    df = materialize(df, "numbered")
    block = hot_key_blocks(df, keys, order)
    return with_window_columns(df, keys, order, block, totals={"ordinal": F.lit(1)})


def hot_key_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> Column | None:
    """Return a block ID column that splits hot keys evenly, or None if no key is hot.

    This counts and samples ``df``, so pass a plain scan; the column is also valid for DataFrames
    derived from it. The sample only determines the split points (at most about
    ``MAX_SPLIT_POINTS``) and never affects results. The split points are literals, so block
    assignment is deterministic across task retries.
    """
    row_count = df.count()
    rows_per_block = _get_rows_per_block(df.sparkSession, row_count)
    if row_count <= 2 * rows_per_block:
        return None

    key_hash = F.xxhash64(*keys)
    position = F.struct(key_hash.alias("key"), _sort_key(order).alias("within_key"))
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    sample = df.select(position.alias("at")).sample(
        samples_per_block / rows_per_block, seed=0
    )
    row_number = F.row_number().over(Window.partitionBy("at.key").orderBy("at"))
    hot_keys, split_points_json, split_count = (
        sample.withColumn("ends_block", row_number % samples_per_block == 0)
        .filter("ends_block")
        .agg(
            F.collect_set("at.key"),
            F.to_json(F.sort_array(F.collect_list("at"))),
            F.count("*"),
        )
        .first()
    )
    if not hot_keys:
        return None

    position_type = sample.schema["at"].dataType.simpleString()
    split_points = F.from_json(F.lit(split_points_json), f"array<{position_type}>")
    return F.when(
        key_hash.isin(hot_keys),
        _count_below(split_points, split_count, position.cast(position_type)),
    )


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], block: Column | None
) -> DataFrame:
    """Drop duplicate rows. If no key is hot, ``with_window_columns`` reuses this shuffle."""
    return (df.repartition(*keys) if block is None else df).distinct()


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column | None,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``.

    ``totals`` are running sums including the current row, ``previous`` the last non-null values
    before it and ``following`` the first non-null values after it. ``block`` must be non-decreasing
    in ``order``. It is null for keys that are not split, and None if no key is split.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    partition_keys = list(keys)
    if block is not None:
        df, partition_keys = df.withColumn("_block", block), [*keys, "_block"]

    preceding_window, following_window = _window_frames(partition_keys, order)
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = df.withColumns(
        {
            name: F.sum(F.zeroifnull(value)).over(running_window)
            for name, value in totals.items()
        }
        | {
            name: F.last(value, True).over(preceding_window)
            for name, value in previous.items()
        }
        | {
            name: F.last(value, True).over(following_window)
            for name, value in following.items()
        }
    )
    if block is None:
        return windowed

    def sort_key_if_not_null(value: Column) -> Column:
        return F.when(value.isNotNull(), _sort_key(order))

    block_summaries = (
        df.filter(F.col("_block").isNotNull())
        .groupBy(partition_keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in following.items()
            ),
        )
    )
    preceding_blocks, following_blocks = _window_frames(keys, [F.col("_block")])
    carryover = F.struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in totals),
        *(F.last(name, True).over(preceding_blocks).alias(name) for name in previous),
        *(F.last(name, True).over(following_blocks).alias(name) for name in following),
    )
    block_carryovers = block_summaries.select(
        F.struct(*partition_keys).alias("_into"), carryover.alias("_carry")
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col("_into")[name]) for name in partition_keys
    ]
    return (
        windowed.join(block_carryovers, join_condition, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carry.{name}") for name in totals}
            | {
                name: F.coalesce(name, f"_carry.{name}")
                for name in (*previous, *following)
            }
        )
        .drop("_block", "_into", "_carry")
    )


def _get_rows_per_block(spark: SparkSession, row_count: int) -> int:
    min_block_rows = int(
        spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_block_rows,
        row_count // min(BLOCKS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS),
    )


def _count_below(sorted_values: Column, size: int, threshold: Column) -> Column:
    """Count the values below ``threshold`` in a sorted array of length ``size``, by binary search."""
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_values, low + step - 1) < target, low + step
            ).otherwise(low)

        return F.aggregate(steps, F.lit(0), advance)

    # Wrap the threshold in a one-element array so it is evaluated once instead of at every step.
    return F.transform(F.array(threshold), binary_search)[0]


def _sort_key(order: Sequence[Column]) -> Column:
    return F.struct(
        *(column.alias(f"order_{index}") for index, column in enumerate(order))
    )


def _window_frames(
    keys: Sequence[str], order: Sequence[Column]
) -> tuple[WindowSpec, WindowSpec]:
    """Return window specs for the preceding rows and the following rows.

    The second uses a reversed sort order so that it is evaluated in linear time.
    """
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return window.orderBy(*order), window.orderBy(*(column.desc() for column in order))
