import pytest
from pyspark.sql import functions as F

from rostersift.llm.sieve import apply_bloom_filter
from tests.llm.support import create_df
from tests.support.frames import to_multiset, get_executed_plan


def create_hashed_keys_df(spark, num_rows):
    return spark.range(num_rows).withColumn("key", F.xxhash64("id"))


@pytest.mark.parametrize(("max_blocks", "most_strangers"), [(1_000, 20), (1, 195_000)])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, max_blocks, most_strangers
):
    filtered_df = apply_bloom_filter(
        create_hashed_keys_df(spark, 200_000),
        create_hashed_keys_df(spark, 5_000),
        "key",
        max_blocks,
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000
    assert false_positives <= most_strangers


def test_only_bloom_filter_is_shuffled(spark):
    plan = get_executed_plan(
        apply_bloom_filter(
            create_hashed_keys_df(spark, 1_000),
            create_hashed_keys_df(spark, 100),
            "key",
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("BroadcastExchange") < plan.index("Exchange hashpartitioning")


def test_handles_null_keys_duplicate_keys_and_empty_input(spark):
    keys_df, empty_df = (
        create_df(spark, "key long", keys) for keys in ([(-7,), (-7,), (None,)], [])
    )
    assert to_multiset(apply_bloom_filter(keys_df, keys_df, "key")) == to_multiset(
        [(-7,), (-7,)]
    )
    assert apply_bloom_filter(keys_df, empty_df, "key").isEmpty()
    assert apply_bloom_filter(empty_df, keys_df, "key").isEmpty()
