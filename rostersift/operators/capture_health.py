"""Data quality checks for captured pages: session state, HTTP errors and markup changes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.html import parse_page
from rostersift.functions.http import http_error_message, is_http_error
from rostersift.functions.page_rules import DEFAULT_RULES, PageRules, any_match
from rostersift.functions.text import null_to_empty
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.operators.profile_pages import with_controls
from rostersift.operators.search_pages import find_result_cards
from rostersift.operators.spreading import ensure_min_partitions

_SOURCE_COLUMNS = ["source", "source_id", "page_no"]


def flag_signed_in_pages(
    captures: DataFrame,
    visits: DataFrame,
    rules: PageRules = DEFAULT_RULES,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Flag whether the session was signed in on each captured page.

    A sign-in URL means signed out. Otherwise, a members-only URL or page element means signed in.
    """
    pages = captures.select(
        *_search_source_columns(), F.col("url").alias("address"), "html"
    ).union(
        visits.select(
            *_source_columns("profile", "visit_id"),
            null_to_empty(F.col("final_url")),
            "html",
        )
    )
    signed_in_by_url = signed_in_by_address(F.col("address"), rules, site)
    # Skip HTML parsing when the URL alone determines the result, as it does for most pages.
    pages = pages.select(
        *_SOURCE_COLUMNS,
        signed_in_by_url.alias("by_address"),
        F.when(signed_in_by_url.isNull(), F.col("html")).alias("html"),
    )
    signed_in = F.coalesce("by_address", has_member_element(F.col("page"), rules))
    return (
        pages.withColumn("page", parse_page(F.col("html")))
        .select(*_SOURCE_COLUMNS, signed_in.alias("signed_in"))
        .distinct()
    )


def signed_in_by_address(url: Column, rules: PageRules, site: Site) -> Column:
    """Return false for a sign-in URL, true for a members-only URL, and null otherwise."""

    def matches_path(*paths: str) -> Column:
        return reduce(
            or_, (url.contains(site.domain + path) for path in paths), F.lit(False)
        )

    is_profile = matches_path(site.profile_marker) & ~url.contains("login")
    return F.when(matches_path(*rules.sign_in_paths), False).when(
        matches_path(*rules.member_paths) | is_profile, True
    )


def has_member_element(page: Column, rules: PageRules) -> Column:
    """Check whether a parsed page contains an element shown only to signed-in users."""
    return any_match(page, rules.signed_in)


def get_http_errors(
    attempts: DataFrame, captures: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return all HTTP errors from runs, crawls and profile visits, with readable messages."""
    status = F.col("http_status")
    return (
        attempts.select(*_source_columns("attempt", "seq"), status, "url")
        .union(captures.select(*_search_source_columns(), status, "url"))
        .union(visits.select(*_source_columns("profile", "visit_id"), status, "url"))
        .filter(is_http_error(status))
        .distinct()
        .select(
            *_SOURCE_COLUMNS,
            status,
            http_error_message(status, F.col("url")).alias("message"),
        )
    )


def compute_selector_health(
    captures: DataFrame, visits: DataFrame, rules: PageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily share of pages that the selector rules match.

    A search page must have a result card, and a profile page a More or Connect button. A drop in
    the share indicates that the site's markup changed.
    """
    is_loaded = F.col("html").isNotNull() & ~is_http_error(F.col("http_status"))
    capture_date = F.col("captured_at").cast("date").alias("capture_date")
    cards = find_result_cards(F.col("page"), rules)
    search_pages = (
        ensure_min_partitions(captures.filter(is_loaded))
        .withColumn("page", parse_page(F.col("html")))
        .select(
            *_search_source_columns(),
            capture_date,
            (F.array_size(cards) > 0).alias("recognized"),
        )
        .distinct()
        .drop("source_id", "page_no")
    )
    profile_pages = with_controls(visits.filter(is_loaded), rules).select(
        F.lit("profile"), capture_date, F.col("more_visible") | F.col("connect_visible")
    )
    return (
        search_pages.union(profile_pages)
        .groupBy("source", "capture_date")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("recognized").alias("recognized"),
        )
        .withColumn("recognized_share", F.col("recognized") / F.col("page_count"))
    )


def _source_columns(
    source_name: str, id_column: str, page_no: Column | int = 0
) -> list[Column]:
    columns = (F.lit(source_name), F.col(id_column), F.lit(page_no))
    return [column.alias(alias) for column, alias in zip(columns, _SOURCE_COLUMNS)]


def _search_source_columns() -> list[Column]:
    return _source_columns("search", "crawl_id", F.col("page_no"))
