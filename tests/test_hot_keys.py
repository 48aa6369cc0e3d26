"""Data skew tests: operators return exact results while distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rostersift.operators.components import connected_components
from rostersift.operators.keyed import last_per_key, skew_join
from rostersift.operators.ordered import (
    MIN_BLOCK_ROWS_SETTING,
    with_window_columns,
    hot_key_blocks,
)
from tests.support.frames import to_multiset, get_executed_plan, settings

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed data: key 0 has a third of the rows, null a sixth, other keys about 30 each."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id",
        F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 499 + 1).alias("key"),
        F.when(row_id % 11 > 0, F.md5((row_id % 5000).cast("string"))).alias("label"),
        F.when(row_id % 4001 == 0, row_id).alias("rare"),
    )


def test_skew_join_to_aggregate_splits_skewed_partitions(spark, rows):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        min_id_df = rows.groupBy("key").agg(F.min("id").alias("lowest"))
        joined_dfs = rows.join(min_id_df, "key", "left"), skew_join(
            rows, min_id_df, ["key"], "left"
        )
        baseline_df, skew_join_df = (
            joined_df.groupBy("key", "label").agg(F.sum(F.col("id") - F.col("lowest")))
            for joined_df in joined_dfs
        )
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert to_multiset(skew_join_df) == to_multiset(baseline_df)


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(3).select(F.col("id").cast("int"))
    assert skew_join(spark.range(5), int_keys_df, ["id"]).count() == 3


def test_last_per_key_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(last_per_key(rows, ["key"], "id"))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_hot_key_blocks_are_balanced_and_match_standard_window(spark, rows):
    order_by = [F.col("label"), F.col("id")]
    sparse_col = F.col("rare")
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: "500"}):
        block_col = hot_key_blocks(rows, ["key"], order_by)
    block_sizes = rows.groupBy("key", block_col.alias("block")).count().collect()
    assert max(row["count"] for row in block_sizes) < 1000
    assert {row.key for row in block_sizes if row.block is not None} == {0, None}

    window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "id",
        F.row_number()
        .over(Window.partitionBy("key").orderBy(order_by))
        .alias("number"),
        F.last(sparse_col, True).over(window.orderBy(order_by)).alias("before"),
        F.last(sparse_col, True)
        .over(window.orderBy([col.desc() for col in order_by]))
        .alias("after"),
    )
    window_columns = {
        "totals": {"number": F.lit(1)},
        "previous": {"before": sparse_col},
        "following": {"after": sparse_col},
    }
    actual_df = with_window_columns(
        rows, ["key"], order_by, block_col, **window_columns
    )
    assert to_multiset(actual_df, *expected_df.columns) == to_multiset(expected_df)


def test_hot_key_blocks_returns_none_without_skew(spark, rows):
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: "500"}):
        assert hot_key_blocks(rows.filter("key > 0"), ["key"], [F.col("id")]) is None


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:]
    pairs = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges = [(1, *pair) for pair in pairs * 2] + [(2, chain[0], star[0])]
    edges_df = spark.createDataFrame(
        edges, "account_id bigint, node string, neighbour string"
    )
    expected = [(1, chain), (1, star), (1, cycle), (2, [chain[0], star[0]])]
    assert to_multiset(connected_components(edges_df, ["account_id"])) == to_multiset(
        (account_id, node, min(component))
        for account_id, component in expected
        for node in sorted(component)[1:]
    )
