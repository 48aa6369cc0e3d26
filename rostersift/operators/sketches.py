"""Approximate aggregates across all inboxes, using mergeable sketches to avoid shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.urls import DEFAULT_SITE, Site, normalize_url
from rostersift.operators.inbox import find_unreplied_senders

# 2**14 registers: a standard error of 0.8% in 16 KB.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Per-task frequency sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def summarize_monthly_activity(
    messages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count messages per month and estimate the distinct senders, conversations and accounts."""
    conversation_hash = F.when(
        F.col("conversation_id").isNotNull(),
        F.xxhash64("account_id", "conversation_id"),
    )
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .select(
            F.trunc(F.col("sent_at").cast("date"), "month").alias("month_start"),
            normalize_url(F.col("sender_url"), site).alias("sender"),
            conversation_hash.alias("conversation"),
            "account_id",
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("message_count"),
            _estimate_distinct_count("sender").alias("sender_count"),
            _estimate_distinct_count("conversation").alias("conversation_count"),
            _estimate_distinct_count("account_id").alias("account_count"),
        )
    )


def find_frequent_senders(
    messages: DataFrame, min_share: float = 0.0005, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find every profile with at least ``min_share`` of all messages, and none below half of that.

    A Misra-Gries frequent-items sketch tracking m profiles has an error below 3.5 / m of the total.
    It is sized for an error of ``min_share / 4``, and the cutoff is that far from both bounds.
    """
    tolerance = min_share / 4
    max_tracked = math.ceil(3.5 / tolerance)
    urls = messages.select(
        normalize_url(F.col("sender_url"), site).alias("url"),
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group"),
    )
    merged = (
        urls.filter(F.col("url").isNotNull())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_tracked})")), "total"
        )
        .filter(F.col("count") >= F.col("total") * (min_share - tolerance))
        .select(F.col("item").alias("url"), F.col("count").alias("message_count"))
    )


def estimate_unreplied_quantiles(
    messages: DataFrame,
    accounts: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the message count per sender and unreplied conversation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        find_unreplied_senders(messages, accounts)
        .agg(
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx("from_count", probabilities, QUANTILE_ACCURACY).alias(
                "from_count"
            ),
            F.count("*").alias("value_count"),
        )
        .select(F.inline(F.arrays_zip("percent", "from_count")), "value_count")
    )


def _estimate_distinct_count(column: str) -> Column:
    # A merged sketch estimates from its registers alone, so the result is independent of row order.
    sketch = F.hll_sketch_agg(column, HLL_PRECISION)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
