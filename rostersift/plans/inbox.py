"""Queries on the loaded inboxes and contact lists."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.review import review_inboxes
from rostersift.operators import candidates, contacts, identity, inbox, sketches
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables

_INBOX = ("messages", "accounts")
_INBOX_AND_CONTACTS = ("messages", "contacts", "accounts")


def removal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the contacts who sent three or more messages in an unreplied conversation."""
    tables = load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    return review_inboxes(*tables, new_scratch_path(spark, "review"))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox's top five senders by message count."""
    return inbox.get_top_senders(*load_tables(spark, data_dir, "messages"))


def top_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox's top five conversations by message count."""
    return inbox.get_top_conversations(*load_tables(spark, data_dir, "messages"))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages from the owner and from each other sender, per conversation."""
    return inbox.summarize_conversations(*load_tables(spark, data_dir, *_INBOX))


def unreplied_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the senders in conversations with no message from the owner, within each account."""
    return inbox.rank_unreplied(conversation_summary(spark, data_dir))


def never_answered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders the owner never answered in any conversation, with their message totals."""
    return inbox.find_never_answered_senders(*load_tables(spark, data_dir, *_INBOX))


def unanswered_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with three or more messages since the owner's last message."""
    return inbox.find_unanswered_streaks(*load_tables(spark, data_dir, *_INBOX))


def cross_account_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles that sent unanswered messages to multiple accounts."""
    return inbox.find_cross_account_senders(*load_tables(spark, data_dir, *_INBOX))


def unreplied_sender_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unanswered sender by whether the name matches one contact, several or none."""
    return candidates.classify_sender_matches(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def inbox_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the inbox analysis, per account."""
    return candidates.compute_candidate_funnel(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def candidate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the removal candidates at each threshold from 1 to 10."""
    return candidates.sweep_thresholds(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def candidate_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per removal candidate, with the evidence and an ambiguous-name flag."""
    return candidates.build_review_sheet(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def loose_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates that exact matching misses because of case, whitespace or Unicode form."""
    return candidates.find_normalized_name_matches(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def candidates_by_profile_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removal candidates by matching on the sender's profile URL."""
    return candidates.find_candidates_by_profile_url(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def candidates_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each company's contacts that are removal candidates."""
    return candidates.summarize_candidates_by_company(
        *load_tables(spark, data_dir, *_INBOX_AND_CONTACTS)
    )


def ambiguous_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple contacts of an account, which could cause false matches."""
    return contacts.find_ambiguous_names(*load_tables(spark, data_dir, "contacts"))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's profile URLs into connected components linked by shared names."""
    return identity.resolve_identity_groups(
        *load_tables(spark, data_dir, "messages", "contacts")
    )


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct profiles, conversations and accounts active each month."""
    return sketches.summarize_monthly_activity(
        *load_tables(spark, data_dir, "messages")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent senders across all inboxes, with approximate message counts."""
    return sketches.find_frequent_senders(*load_tables(spark, data_dir, "messages"))


def approx_unreplied_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the message counts of unanswered senders."""
    return sketches.estimate_unreplied_quantiles(*load_tables(spark, data_dir, *_INBOX))
