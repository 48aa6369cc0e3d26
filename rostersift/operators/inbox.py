"""Analyze each account's message senders and whether the account owner replied.

``accounts`` maps each ``account_id`` to its ``owner_name``; unlisted accounts are skipped. A
conversation is unreplied if the owner sent none of its messages, regardless of message order.
Names are matched exactly, and messages are not deduplicated.

Messages are first aggregated by conversation and sender. Owner replies are then detected with a
join rather than a window, so a very large account or group conversation is not processed by a
single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.functions.urls import DEFAULT_SITE, Site, absolute_url, is_profile_url
from rostersift.operators.keyed import skew_join, top_per_key
from rostersift.operators.ordered import number_rows
from rostersift.schemas import (
    ACCOUNT_KEY,
    ACCOUNT_URL_KEY,
    CONVERSATION_KEY,
    SENDER_KEY,
    TABLE_SCHEMAS,
)

# Minimum messages in one unreplied conversation for a sender to become a removal candidate.
MIN_MESSAGES = 3
TOP_COUNT = 5


def create_accounts(spark: SparkSession, owner_names: Mapping[int, str]) -> DataFrame:
    """Create an ``accounts`` DataFrame from a small mapping of account ID to owner name."""
    return spark.createDataFrame(list(owner_names.items()), TABLE_SCHEMAS["accounts"])


def get_top_senders(messages: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return each account's top senders by message count, including the owner."""
    return _get_most_frequent(messages, "sender", count)


def get_top_conversations(messages: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return each account's top conversations by message count."""
    return _get_most_frequent(messages, "conversation_id", count)


def filter_attributed_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with an account, conversation and sender; rename ``sender`` to ``from_name``."""
    has_required_keys = (
        "account_id IS NOT NULL AND conversation_id IS NOT NULL AND sender IS NOT NULL"
    )
    return messages.filter(has_required_keys).withColumnRenamed("sender", "from_name")


def count_messages_by_sender(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``from_count`` and any extra aggregates per conversation and sender (``from_name``)."""
    return (
        filter_attributed_messages(messages)
        .groupBy(*CONVERSATION_KEY, "from_name")
        .agg(F.count("*").alias("from_count"), *extra_aggs)
    )


def filter_known_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the rows whose account is in ``accounts``."""
    return skew_join(df, accounts.select(ACCOUNT_KEY), ACCOUNT_KEY)


def filter_from_owner(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the rows whose ``from_name`` is the account owner."""
    owners = accounts.select("account_id", F.col("owner_name").alias("from_name"))
    return skew_join(df, owners, SENDER_KEY)


def filter_unreplied_counts(
    counts: DataFrame, accounts: DataFrame, min_messages: int = 1
) -> DataFrame:
    """Keep ``count_messages_by_sender`` rows that meet the threshold in unreplied conversations."""
    frequent_senders = counts.filter(F.col("from_count") >= min_messages)
    return _filter_unreplied(
        frequent_senders, _get_answered_conversations(counts, accounts), accounts
    )


def find_unreplied_senders(
    messages: DataFrame, accounts: DataFrame, min_messages: int = 1
) -> DataFrame:
    """Return one row per unreplied conversation and sender with at least ``min_messages`` in it."""
    return filter_unreplied_counts(
        count_messages_by_sender(messages), accounts, min_messages
    )


def find_unreplied_messages(
    messages: DataFrame, accounts: DataFrame, *columns: Column
) -> DataFrame:
    """Return the conversation key and ``columns`` of every message in an unreplied conversation."""
    attributed = filter_attributed_messages(messages).select(
        *CONVERSATION_KEY, *columns
    )
    return _filter_unreplied(attributed, _answered(messages, accounts), accounts)


def find_unreplied_profiles(
    messages: DataFrame,
    accounts: DataFrame,
    min_messages: int,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Like ``find_unreplied_senders``, but group by normalized profile ``url`` instead of name."""
    frequent_profiles = _count_messages_by_profile(messages, site).filter(
        F.col("from_count") >= min_messages
    )
    return _filter_unreplied(frequent_profiles, _answered(messages, accounts), accounts)


def summarize_conversations(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count messages per conversation and non-owner sender, with the owner's as ``user_count``.

    A conversation with no named sender other than the owner gets one placeholder row with a null
    name and a count of 0. An account's messages with a null conversation ID also get one such row.
    """
    is_attributed = F.col("conversation_id").isNotNull() & F.col("sender").isNotNull()
    counts = messages.groupBy(
        *CONVERSATION_KEY, F.when(is_attributed, F.col("sender")).alias("sender")
    ).count()
    sender = F.col("sender")
    counts = skew_join(counts, accounts, ACCOUNT_KEY).select(
        *CONVERSATION_KEY,
        F.nullif(sender, F.col("owner_name")).alias("from_name"),
        F.when(sender != F.col("owner_name"), F.col("count"))
        .otherwise(0)
        .alias("from_count"),
        F.when(sender == F.col("owner_name"), F.col("count"))
        .otherwise(0)
        .alias("own_count"),
        # Wrap the ID in an array to make the join key null-safe.
        F.array("conversation_id").alias("thread"),
    )
    thread_key = ["account_id", "thread"]
    conversation_totals = counts.groupBy(thread_key).agg(
        F.sum("own_count").alias("user_count"),
        F.sum("from_count").alias("others_count"),
    )
    # With no other senders, the placeholder is the owner's row, or failing that the null sender's.
    is_placeholder = (F.col("others_count") == 0) & (
        F.col("own_count") == F.col("user_count")
    )
    return (
        skew_join(counts, conversation_totals, thread_key)
        .filter(F.col("from_name").isNotNull() | is_placeholder)
        .select(*CONVERSATION_KEY, "from_name", "from_count", "user_count")
    )


def rank_unreplied(summary: DataFrame) -> DataFrame:
    """Rank each account's unreplied summary rows by descending message count."""
    conversation_id = F.col("conversation_id")
    name = F.col("from_name")
    order_by = [
        -F.col("from_count"),
        conversation_id.isNull(),
        conversation_id,
        name.isNull(),
        name,
    ]
    return number_rows(
        summary.filter(F.col("user_count") == 0).drop("user_count"),
        ACCOUNT_KEY,
        order_by,
    )


def find_never_answered_senders(
    messages: DataFrame, accounts: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Find senders with at least ``min_messages`` in total and no answered conversations."""
    counts = count_messages_by_sender(messages)
    senders = (
        _flag_answered(counts, _get_answered_conversations(counts, accounts))
        .groupBy(SENDER_KEY)
        .agg(
            F.sum("from_count").alias("message_count"),
            F.count("*").alias("conversation_count"),
            F.max("from_count").alias("most_in_one"),
            F.bool_or("answered").alias("answered"),
        )
        .filter(~F.col("answered") & (F.col("message_count") >= min_messages))
    )
    return filter_known_accounts(senders.drop("answered"), accounts)


def find_unanswered_streaks(
    messages: DataFrame, accounts: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Find senders with at least ``min_messages`` strictly after the owner's last message, if any."""
    timestamped = filter_attributed_messages(messages).dropna(subset="sent_at")
    owner_last_sent = (
        filter_from_owner(timestamped, accounts)
        .groupBy(CONVERSATION_KEY)
        .agg(F.max("sent_at").alias("owner_last_at"))
    )
    streaks = (
        skew_join(timestamped, owner_last_sent, CONVERSATION_KEY, "left")
        .filter(
            F.col("owner_last_at").isNull()
            | (F.col("sent_at") > F.col("owner_last_at"))
        )
        .groupBy(*CONVERSATION_KEY, "from_name")
        .agg(
            F.count("*").alias("streak"),
            F.max("owner_last_at").alias("owner_last_at"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    return filter_known_accounts(
        streaks.filter(F.col("streak") >= min_messages), accounts
    )


def find_answered_senders(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the non-owner senders in each answered conversation, with ``owner_last_at``."""
    counts = count_messages_by_sender(messages, F.max("sent_at").alias("last_sent"))
    owners = filter_from_owner(counts, accounts).select(
        *CONVERSATION_KEY,
        F.col("from_name").alias("owner_name"),
        F.col("last_sent").alias("owner_last_at"),
    )
    return (
        skew_join(counts, owners, CONVERSATION_KEY)
        .filter(F.col("from_name") != F.col("owner_name"))
        .select(*CONVERSATION_KEY, "from_name", "owner_last_at")
    )


def find_cross_account_senders(
    messages: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
    min_accounts: int = 2,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Find profiles flagged by at least ``min_accounts`` accounts.

    An account flags a profile that sent at least ``min_messages`` in one unreplied conversation.
    """
    received = skew_join(
        filter_attributed_messages(messages), accounts, ACCOUNT_KEY
    ).filter(F.col("from_name") != F.col("owner_name"))
    is_flagged = ~F.col("answered") & (F.col("from_count") >= min_messages)
    return (
        _flag_answered(
            _count_messages_by_profile(received, site), _answered(messages, accounts)
        )
        .groupBy(ACCOUNT_URL_KEY)
        .agg(
            F.bool_or(is_flagged).alias("flagged"),
            F.sum("from_count").alias("message_count"),
        )
        .groupBy("url")
        .agg(
            F.count_if("flagged").alias("accounts_flagging"),
            F.count("*").alias("accounts_messaged"),
            F.sum("message_count").alias("message_count"),
        )
        .filter(F.col("accounts_flagging") >= min_accounts)
        .withColumn(
            "flag_share", F.col("accounts_flagging") / F.col("accounts_messaged")
        )
    )


def _get_most_frequent(messages: DataFrame, column: str, count: int) -> DataFrame:
    counts = (
        messages.filter(F.col(column).isNotNull())
        .groupBy("account_id", column)
        .agg(F.count("*").alias("message_count"))
    )
    return top_per_key(counts, ACCOUNT_KEY, [F.desc("message_count"), column], count)


def _count_messages_by_profile(messages: DataFrame, site: Site) -> DataFrame:
    sender_url = F.col("sender_url")
    return (
        messages.filter(
            F.col("conversation_id").isNotNull() & is_profile_url(sender_url, site)
        )
        .groupBy(*CONVERSATION_KEY, absolute_url(sender_url, site).alias("url"))
        .agg(F.count("*").alias("from_count"))
    )


def _answered(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        filter_from_owner(filter_attributed_messages(messages), accounts)
        .select(CONVERSATION_KEY)
        .distinct()
    )


def _get_answered_conversations(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    # The filter is always true, but referencing the count prevents column pruning. This branch's
    # plan then matches the caller's, so Spark reuses one scan and shuffle of the messages for both.
    return filter_from_owner(counts.filter(F.col("from_count") > 0), accounts).select(
        CONVERSATION_KEY
    )


def _filter_unreplied(
    df: DataFrame, answered: DataFrame, accounts: DataFrame
) -> DataFrame:
    return filter_known_accounts(
        skew_join(df, answered, CONVERSATION_KEY, "left_anti"), accounts
    )


def _flag_answered(df: DataFrame, answered: DataFrame) -> DataFrame:
    flagged = skew_join(
        df, answered.withColumn("answered", F.lit(True)), CONVERSATION_KEY, "left"
    )
    return flagged.fillna(False, "answered")
