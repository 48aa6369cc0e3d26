"""Queries on saved HTML pages."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.extraction import extract_searches, parse_pages
from rostersift.jobs.recovery import recover_pages
from rostersift.operators import capture_health, profile_pages, search_pages
from rostersift.operators.crawls import find_crawl_stops
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables


def search_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct profiles per crawl from saved search pages; export non-dry runs as CSV."""
    captures, crawls = load_tables(spark, data_dir, "captures", "crawls")
    return extract_searches(captures, crawls, new_scratch_path(spark, "profiles"))


def page_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved search page and count the missed profiles recovered from it."""
    captures, crawls = load_tables(spark, data_dir, "captures", "crawls")
    return recover_pages(captures, crawls, new_scratch_path(spark, "recovery"))


def saved_crawl_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each crawl with saved HTML stopped, to identify searches to rerun."""
    captures, crawls = load_tables(spark, data_dir, "captures", "crawls")
    return find_crawl_stops(parse_pages(captures, crawls), crawls)


def search_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the profile link, name and location from every result card."""
    return search_pages.extract_cards(*load_tables(spark, data_dir, "captures"))


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile link of every card, marking mutual connections and the card's own link."""
    return search_pages.extract_card_links(*load_tables(spark, data_dir, "captures"))


def search_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards found and the cards extracted on each saved search page."""
    return search_pages.compute_page_stats(*load_tables(spark, data_dir, "captures"))


def next_page_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each saved search page has a next page."""
    return search_pages.detect_next_page(*load_tables(spark, data_dir, "captures"))


def profile_page_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the More, Connect and Remove controls on each saved profile page."""
    visits = profile_pages.with_controls(*load_tables(spark, data_dir, "profile_pages"))
    return visits.select("visit_id", "more_visible", "connect_visible", "remove_found")


def profile_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connection status and removal outcome for each saved profile visit."""
    return profile_pages.check_visits(*load_tables(spark, data_dir, "profile_pages"))


def signed_in_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the session was signed in on each saved page."""
    captures, visits = load_tables(spark, data_dir, "captures", "profile_pages")
    return capture_health.flag_signed_in_pages(captures, visits)


def http_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the HTTP errors from runs, crawls and profile visits, each with an error message."""
    tables = load_tables(spark, data_dir, "attempts", "captures", "profile_pages")
    return capture_health.get_http_errors(*tables)


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the page selectors match, by day."""
    captures, visits = load_tables(spark, data_dir, "captures", "profile_pages")
    return capture_health.compute_selector_health(captures, visits)
