"""Contact list transformations: name lookups, ambiguous names and diffs between exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.text import full_name
from rostersift.functions.urls import DEFAULT_SITE, Site, normalize_url
from rostersift.operators.keyed import skew_join
from rostersift.schemas import ACCOUNT_KEY, ACCOUNT_URL_KEY, SENDER_KEY


def with_sender_name(contacts: DataFrame) -> DataFrame:
    """Add ``from_name``, the name under which the contact appears in messages."""
    return contacts.withColumn(
        "from_name", full_name(F.col("first_name"), F.col("last_name"))
    )


def get_named_urls(contacts: DataFrame) -> DataFrame:
    """Return the account, ``from_name`` and ``url`` of contact rows with a full name and a URL.

    Duplicates are preserved.
    """
    is_complete = "first_name IS NOT NULL AND last_name IS NOT NULL AND url IS NOT NULL"
    return with_sender_name(contacts.filter(is_complete)).select(*SENDER_KEY, "url")


def get_profile_urls(contacts: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each account's valid contact URLs, normalized and deduplicated."""
    urls = contacts.select("account_id", normalize_url(F.col("url"), site).alias("url"))
    return urls.filter(F.col("url").isNotNull()).distinct()


def build_name_lookup(contacts: DataFrame) -> DataFrame:
    """Return the row count, distinct URL count and minimum URL per account and ``from_name``."""
    return (
        with_sender_name(contacts)
        .groupBy(SENDER_KEY)
        .agg(
            F.count("*").alias("contact_rows"),
            F.count_distinct("url").alias("url_count"),
            F.min("url").alias("first_url"),
        )
    )


def find_ambiguous_names(contacts: DataFrame) -> DataFrame:
    """Find names shared by multiple contacts in the same account, with their sorted URLs."""
    return (
        get_named_urls(contacts)
        .groupBy("account_id", F.col("from_name").alias("full_name"))
        .agg(F.sort_array(F.collect_set("url")).alias("urls"))
        .select(
            "account_id",
            "full_name",
            F.size("urls").cast("bigint").alias("url_count"),
            "urls",
        )
        .filter(F.col("url_count") > 1)
    )


def diff_contacts(
    stored: DataFrame, exported: DataFrame, files: DataFrame
) -> DataFrame:
    """Classify each URL as ``added``, ``removed`` or ``kept`` in its account's new export.

    ``files`` holds one ``file_id`` per account with a new export. An export may be empty.
    """
    combined_urls = stored.select(
        *ACCOUNT_URL_KEY, F.lit(False).alias("exported")
    ).union(exported.select(*ACCOUNT_URL_KEY, F.lit(True)))
    change_type = (
        F.when(F.bool_and("exported"), "added")
        .when(F.bool_or("exported"), "kept")
        .otherwise("removed")
    )
    return (
        skew_join(combined_urls.filter(F.col("url").isNotNull()), files, ACCOUNT_KEY)
        .groupBy(*ACCOUNT_URL_KEY, "file_id")
        .agg(change_type.alias("change"))
        .select(*ACCOUNT_URL_KEY, "change", "file_id")
    )
