"""Cleaning and deduplication of profiles from extracted search pages, regardless of crawl outcome.

``pages`` has the schema of the ``page_results`` table. Malformed pages and entries are dropped and
never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.arrays import bind_once
from rostersift.functions.text import clean_name, location_or_unknown
from rostersift.functions.urls import DEFAULT_SITE, Site, absolute_url, is_profile_url
from rostersift.operators.keyed import first_per_key
from rostersift.schemas import CRAWL_URL_KEY, PAGE_KEY


def extract_profile_occurrences(
    pages: DataFrame, site: Site = DEFAULT_SITE, page_columns: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return a cleaned row per valid profile occurrence on error-free pages. Supports streaming."""
    url = F.col("profile.url")
    return (
        pages.filter(~F.col("timed_out") & F.col("error").isNull())
        .select(*page_columns, F.posexplode_outer("profiles").alias("index", "profile"))
        .filter(is_profile_url(url, site))
        .select(
            *page_columns,
            absolute_url(url, site).alias("url"),
            (F.col("index") + 1).alias("card_pos"),
            clean_name(F.col("profile.name")).alias("name"),
            location_or_unknown(F.col("profile.location")).alias("location"),
        )
    )


def nullify_duplicate_cards(pages: DataFrame) -> DataFrame:
    """Set entries to null if their exact URL appears earlier on the page. Requires no shuffle."""

    def nullify_duplicates(sorted_cards: Column) -> Column:
        def nullify_if_duplicate(card: Column, index: Column) -> Column:
            is_first = ~card["url"].eqNullSafe(F.get(sorted_cards, index - 1)["url"])
            return F.struct(
                card["index"], F.when(is_first, card["entry"]).alias("entry")
            )

        return F.sort_array(F.transform(sorted_cards, nullify_if_duplicate))["entry"]

    def to_indexed_card(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["url"].alias("url"), index.alias("index"), entry.alias("entry")
        )

    sorted_cards = F.sort_array(F.transform("profiles", to_indexed_card))
    return pages.withColumn("profiles", bind_once(sorted_cards, nullify_duplicates))


def deduplicate_per_page(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Deduplicate profiles within each page, keeping the first card."""
    return first_per_key(
        extract_profile_occurrences(pages, site), [*PAGE_KEY, "url"], "card_pos"
    )


def deduplicate_per_crawl(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Deduplicate profiles within each crawl, keeping the first page and card. Supports streaming."""
    first = F.min(F.struct("page_no", "card_pos", "name", "location")).alias("first")
    return (
        extract_profile_occurrences(pages, site)
        .groupBy(CRAWL_URL_KEY)
        .agg(first)
        .select(*CRAWL_URL_KEY, "first.*")
    )
