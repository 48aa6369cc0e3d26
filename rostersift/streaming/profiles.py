"""Streaming extraction of profiles from crawled pages. Crawl stops and caps do not apply."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rostersift.functions.page_rules import DEFAULT_RULES, PageRules
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.operators.profiles import (
    nullify_duplicate_cards,
    deduplicate_per_crawl,
    extract_profile_occurrences,
)
from rostersift.operators.search_pages import extract_results
from rostersift.sources.stored_table import StoredTable
from rostersift.streaming.sink import append_deduplicated, for_each_batch


def collect_profiles(
    pages: DataFrame,
    profiles_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Upsert each profile from its earliest page in the crawl, even if that page arrives last."""
    return for_each_batch(
        deduplicate_per_crawl(pages, site), profiles_table.add, checkpoint, every
    )


def extract_profiles(
    captures: DataFrame,
    profiles_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
    rules: PageRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Parse saved pages and append each profile once per crawl. Stored rows are never updated.

    In the first batch that contains a profile, its first card on the earliest page is used.
    """
    pages = nullify_duplicate_cards(extract_results(captures, rules, site))
    order_cols = ["page_no", "card_pos"]
    return append_deduplicated(
        extract_profile_occurrences(pages, site),
        profiles_table,
        order_cols,
        checkpoint,
        every,
    )
