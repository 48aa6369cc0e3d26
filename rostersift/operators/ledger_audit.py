"""Pre-removal consistency checks of the ledger against itself, the contact list and the inbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.statuses import is_finished, is_outstanding
from rostersift.functions.urls import (
    DEFAULT_SITE,
    Site,
    absolute_url,
    is_profile_url,
    normalize_url,
)
from rostersift.operators.contacts import get_named_urls, get_profile_urls
from rostersift.operators.inbox import find_answered_senders
from rostersift.operators.keyed import skew_join
from rostersift.operators.ledger import filter_outstanding
from rostersift.schemas import ACCOUNT_URL_KEY, SENDER_KEY
from rostersift.sources.scratch import materialize


def find_url_variants(ledger: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find profiles that appear in an account's ledger under multiple URL variants."""
    url, status = F.col("url"), F.col("status")
    return (
        ledger.filter(is_profile_url(url, site))
        .groupBy("account_id", absolute_url(url, site).alias("normalized_url"))
        .agg(
            F.sort_array(F.collect_list(url)).alias("variants"),
            F.count_if(is_outstanding(status)).alias("outstanding"),
            F.count_if(is_finished(status)).alias("finished"),
        )
        .filter(F.size("variants") > 1)
    )


def audit_contacts(
    ledger: DataFrame, contacts: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find finished rows that are ``still_listed`` and outstanding rows that are ``not_a_contact``.

    Accounts with no contact rows are excluded because their export is missing, not empty.
    """
    contact_urls = get_profile_urls(contacts, site).select(
        "account_id", F.col("url").alias("profile"), F.lit(True).alias("listed")
    )
    normalized_ledger = ledger.withColumn("profile", normalize_url(F.col("url"), site))
    status = F.col("status")
    is_contact = F.col("listed").isNotNull()
    finding = F.when(is_finished(status) & is_contact, "still_listed").when(
        is_outstanding(status) & ~is_contact, "not_a_contact"
    )
    findings = (
        skew_join(normalized_ledger, contact_urls, ["account_id", "profile"], "left")
        .select(*ACCOUNT_URL_KEY, "status", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )
    return skew_join(findings, contacts.select("account_id").distinct(), ["account_id"])


def find_queued_correspondents(
    ledger: DataFrame, contacts: DataFrame, messages: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find outstanding rows for people the account owner has exchanged messages with.

    Conversations are counted per ``person_key``, which uses the name if a URL has exactly one and
    the URL if it has several. People with the same name therefore share one count, which avoids a
    many-to-many join between a common name's URLs and its conversations.
    """
    queued = filter_outstanding(ledger).select(*ACCOUNT_URL_KEY, "status")
    queued_names = skew_join(
        get_named_urls(contacts).distinct(), queued, ACCOUNT_URL_KEY
    )
    queued_names = materialize(queued_names, "queued-names")
    has_single_name = F.count("*") == 1
    identity = F.when(has_single_name, F.min("from_name")).otherwise(F.col("url"))
    people = queued_names.groupBy(*ACCOUNT_URL_KEY, "status").agg(
        has_single_name.alias("by_name"), identity.alias("identity")
    )
    person_key = ["account_id", "by_name", "identity"]
    person_names = (
        skew_join(queued_names, people, ACCOUNT_URL_KEY)
        .select(*person_key, "from_name")
        .distinct()
    )
    conversation_stats = (
        skew_join(find_answered_senders(messages, accounts), person_names, SENDER_KEY)
        .groupBy(person_key)
        .agg(
            F.count_distinct("conversation_id").alias("conversation_count"),
            F.max("owner_last_at").alias("owner_last_at"),
        )
    )
    return skew_join(people, conversation_stats, person_key).drop("by_name", "identity")
