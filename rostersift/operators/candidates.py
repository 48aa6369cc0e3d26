"""Removal candidates: contacts who sent repeated messages in a conversation with no owner reply.

Senders are matched to contacts by exact full name, so all contacts with that name are included
and the result needs manual review. The other functions in this module support that review.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.text import loose_name
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.operators import inbox
from rostersift.operators.contacts import (
    build_name_lookup,
    get_named_urls,
    get_profile_urls,
    with_sender_name,
)
from rostersift.operators.inbox import MIN_MESSAGES
from rostersift.operators.keyed import skew_join
from rostersift.schemas import (
    ACCOUNT_KEY,
    ACCOUNT_URL_KEY,
    CONVERSATION_KEY,
    SENDER_KEY,
)


def find_removal_candidates(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Return one row per unreplied conversation, sender meeting the threshold and matching contact row.

    Counts are not summed across conversations, and duplicate rows are preserved.
    """
    senders = inbox.find_unreplied_senders(messages, accounts, min_messages)
    return skew_join(senders, get_named_urls(contacts), SENDER_KEY).select(
        *SENDER_KEY, "from_count", "url"
    )


def get_candidate_urls(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Return the account, URL and maximum message count of each candidate contact row."""
    senders = _get_max_sender_counts(messages, accounts, min_messages)
    return skew_join(get_named_urls(contacts), senders, SENDER_KEY).select(
        *ACCOUNT_URL_KEY, "from_count"
    )


def find_candidates_by_profile_url(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Match candidates by profile URL, which avoids name collisions and finds renamed contacts."""
    profiles = inbox.find_unreplied_profiles(messages, accounts, min_messages, site)
    matches = skew_join(profiles, get_profile_urls(contacts, site), ACCOUNT_URL_KEY)
    return matches.select(*CONVERSATION_KEY, "url", "from_count")


def find_normalized_name_matches(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Find candidates whose name matches only after case, whitespace and Unicode normalization."""
    contact_urls = get_named_urls(contacts).distinct()
    senders = _get_max_sender_counts(messages, accounts, min_messages)
    unmatched = senders.join(
        contact_urls.select(SENDER_KEY).distinct(), SENDER_KEY, "left_anti"
    )
    normalized_name = loose_name(F.col("from_name")).alias("loose_name")
    matches = skew_join(
        unmatched.select("*", normalized_name),
        contact_urls.select(
            "account_id", F.col("from_name").alias("full_name"), "url", normalized_name
        ),
        ["account_id", "loose_name"],
    )
    return matches.select(*SENDER_KEY, "full_name", "url", "from_count")


def classify_sender_matches(
    messages: DataFrame, contacts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Classify each unreplied sender by whether the name resolves to one contact, several or none."""
    senders = inbox.find_unreplied_senders(messages, accounts)
    url_count = F.col("url_count")
    resolution = (
        F.when(url_count.isNull(), "not_a_contact")
        .when(url_count == 0, "no_url")
        .when(url_count == 1, "unique")
        .otherwise("ambiguous")
    )
    return skew_join(senders, build_name_lookup(contacts), SENDER_KEY, "left").select(
        *CONVERSATION_KEY,
        "from_name",
        "from_count",
        F.zeroifnull("contact_rows").alias("contact_rows"),
        F.zeroifnull(url_count).alias("url_count"),
        resolution.alias("resolution"),
        F.when(url_count == 1, F.col("first_url")).alias("url"),
    )


def build_review_sheet(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Return one row per candidate with a message summary and a flag for ambiguous names."""
    counts = inbox.count_messages_by_sender(
        messages,
        F.min("sent_at").alias("first_sent"),
        F.max(F.struct("sent_at", "content")).alias("latest"),
    )
    sender_stats = (
        inbox.filter_unreplied_counts(counts, accounts, min_messages)
        .groupBy(SENDER_KEY)
        .agg(
            F.count("*").alias("conversation_count"),
            F.sum("from_count").alias("message_count"),
            F.min("first_sent").alias("first_sent"),
            F.max("latest").alias("latest"),
        )
    )
    contact_urls = get_named_urls(contacts).distinct()
    ambiguity_flags = contact_urls.groupBy(SENDER_KEY).agg(
        (F.count("*") > 1).alias("has_namesake")
    )
    return skew_join(
        contact_urls, sender_stats.join(ambiguity_flags, SENDER_KEY), SENDER_KEY
    ).select(
        *SENDER_KEY,
        "url",
        "conversation_count",
        "message_count",
        "first_sent",
        F.col("latest.sent_at").alias("last_sent"),
        F.col("latest.content").alias("last_content"),
        "has_namesake",
    )


def sweep_thresholds(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    max_threshold: int = 10,
) -> DataFrame:
    """Count candidate contacts and their accounts at each threshold from 1 to ``max_threshold``."""
    capped_count = (
        F.least(F.max("from_count"), F.lit(max_threshold)).cast("int").alias("highest")
    )
    counts_by_threshold = (
        skew_join(
            get_named_urls(contacts),
            _get_max_sender_counts(messages, accounts, 1),
            SENDER_KEY,
        )
        .groupBy(ACCOUNT_URL_KEY)
        .agg(capped_count)
        .select(
            "account_id", F.explode(F.sequence(F.lit(1), "highest")).alias("threshold")
        )
        .groupBy("threshold")
        .agg(
            F.count("*").alias("contact_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )
    thresholds = messages.sparkSession.range(
        1, max_threshold + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("threshold"))
    return thresholds.join(counts_by_threshold, "threshold", "left").fillna(0)


def summarize_candidates_by_company(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Compute each company's contact count and share of candidates across all accounts."""
    valid_contacts = inbox.filter_known_accounts(
        contacts.filter(F.col("url").isNotNull()), accounts
    )
    senders = _get_max_sender_counts(messages, accounts, min_messages)
    return (
        skew_join(with_sender_name(valid_contacts), senders, SENDER_KEY, "left")
        .groupBy("company", *ACCOUNT_URL_KEY)
        .agg(F.max("from_count").alias("from_count"))
        .groupBy("company")
        .agg(
            F.count("*").alias("contact_count"),
            F.count("from_count").alias("candidate_count"),
        )
        .withColumn(
            "candidate_share", F.col("candidate_count") / F.col("contact_count")
        )
    )


def compute_candidate_funnel(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Count the rows remaining after each stage of candidate selection, per account."""
    counts = inbox.count_messages_by_sender(messages)
    non_owner_counts = skew_join(counts, accounts, ACCOUNT_KEY).filter(
        F.col("from_name") != F.col("owner_name")
    )
    unreplied_counts = inbox.filter_unreplied_counts(counts, accounts)
    # Pre-aggregate by sender to avoid a many-to-many join on common names.
    senders = unreplied_counts.groupBy(SENDER_KEY).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("from_count") >= min_messages).alias("persistent_pairs"),
    )
    matches = skew_join(get_named_urls(contacts), senders, SENDER_KEY)
    stages = [
        messages.groupBy(ACCOUNT_KEY).agg(F.count("*").alias("message_rows")),
        contacts.groupBy(ACCOUNT_KEY).agg(F.count("*").alias("contact_rows")),
        non_owner_counts.groupBy(ACCOUNT_KEY).agg(F.count("*").alias("sender_pairs")),
        unreplied_counts.groupBy(ACCOUNT_KEY).agg(
            F.count("*").alias("unreplied_pairs")
        ),
        matches.groupBy(ACCOUNT_KEY).agg(
            F.sum("pairs").alias("matched_rows"),
            F.sum("persistent_pairs").alias("candidate_rows"),
            F.count_distinct(F.when(F.col("persistent_pairs") > 0, F.col("url"))).alias(
                "candidate_urls"
            ),
        ),
    ]
    account_ids = accounts.select(ACCOUNT_KEY)
    return reduce(
        lambda acc, stage: acc.join(stage, ACCOUNT_KEY, "left"), stages, account_ids
    ).fillna(0)


def _get_max_sender_counts(
    messages: DataFrame, accounts: DataFrame, min_messages: int
) -> DataFrame:
    """Return each sender's maximum count in an unreplied conversation, if it meets the threshold."""
    senders = inbox.find_unreplied_senders(messages, accounts, min_messages)
    return senders.groupBy(SENDER_KEY).agg(F.max("from_count").alias("from_count"))
