"""Classification of captured search pages and recovery of profiles that extraction missed.

A crawl stops at its first failed or missing page, so valid pages after that one are never read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.http import is_http_error
from rostersift.functions.page_rules import DEFAULT_RULES, PageRules
from rostersift.functions.urls import DEFAULT_SITE, Site, is_profile_url
from rostersift.operators.capture_health import has_member_element, signed_in_by_address
from rostersift.operators.crawls import find_crawl_stops
from rostersift.operators.keyed import skew_join
from rostersift.operators.profiles import deduplicate_per_crawl
from rostersift.operators.search_pages import (
    RESULT_COLUMNS,
    find_result_cards,
    with_results,
)
from rostersift.schemas import PAGE_KEY

OK = "ok"


def classify_captures(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each capture's extraction result with ``address``, ``verdict`` and ``profile_count``.

    The verdict is the first match among ``http_error``, ``timeout``, ``ok`` (has a profile),
    ``signed_out``, ``no_main``, ``no_cards`` and ``no_profiles``. Each page is parsed once and
    classified independently of its crawl's outcome. Duplicates are retained.
    """
    page, page_url = F.col("page"), F.col("url")
    profile_urls = F.array_distinct(
        F.filter("profiles.url", lambda url: is_profile_url(url, site))
    )
    is_signed_in = F.coalesce(
        signed_in_by_address(page_url, rules, site), has_member_element(page, rules)
    )
    verdict = (
        F.when(is_http_error(F.col("http_status")), "http_error")
        .when(F.col("timed_out"), "timeout")
        .when(F.col("profile_count") > 0, OK)
        .when(~is_signed_in, "signed_out")
        .when(F.col("profiles").isNull(), "no_main")
        .when(F.array_size(find_result_cards(page, rules)) == 0, "no_cards")
        .otherwise("no_profiles")
    )
    results = with_results(captures, rules, site).withColumns(
        {
            "address": page_url,
            "profile_count": F.zeroifnull(F.array_size(profile_urls)).cast("bigint"),
        }
    )
    return results.select(
        *RESULT_COLUMNS, "address", verdict.alias("verdict"), "profile_count"
    )


def get_failed_pages(classified: DataFrame) -> DataFrame:
    """Return the address and verdict of every page that is not ``ok``, so it can be recaptured."""
    return (
        classified.filter(F.col("verdict") != OK)
        .select(*PAGE_KEY, "address", "verdict")
        .distinct()
    )


def find_missed_profiles(
    classified: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find profiles on valid pages within a crawl's page cap that are on none of the pages it read.

    Each profile is taken from its first occurrence by page and card.
    """
    crawl_stops = find_crawl_stops(classified, crawls, site).select(
        "crawl_id", "page_cap", "pages_read"
    )
    # A crawl reads a prefix of its pages and the cap excludes only a suffix, so a profile's first
    # page determines both whether the crawl could have seen it and whether it did.
    first_seen = deduplicate_per_crawl(classified.filter(F.col("page_no") >= 1), site)
    is_missed = F.col("page_no").between(
        F.col("pages_read") + 1, F.greatest("page_cap", F.lit(1))
    )
    return (
        skew_join(first_seen, crawl_stops, ["crawl_id"])
        .filter(is_missed)
        .select(first_seen.columns)
    )


def build_recovery_report(
    classified: DataFrame, missed_profiles: DataFrame
) -> DataFrame:
    """Return one row per page with its verdict, profile count and ``recovered`` profile count."""
    recovered_counts = missed_profiles.groupBy(PAGE_KEY).agg(
        F.count("*").alias("recovered")
    )
    pages = classified.select(*PAGE_KEY, "verdict", "profile_count").distinct()
    return pages.join(recovered_counts, PAGE_KEY, "left").fillna(0, "recovered")
