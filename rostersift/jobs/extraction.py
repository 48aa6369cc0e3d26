"""Jobs that extract profiles from search pages into stored tables and CSV lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.functions.page_rules import DEFAULT_RULES, PageRules
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.jobs.reports import log
from rostersift.operators.crawls import (
    nullify_html_beyond_caps,
    get_crawl_profiles,
    filter_live_crawls,
)
from rostersift.operators.keyed import skew_join
from rostersift.operators.profiles import deduplicate_per_crawl
from rostersift.operators.search_pages import extract_results
from rostersift.operators.spreading import ensure_min_partitions
from rostersift.schemas import CRAWL_URL_KEY
from rostersift.sources.csv_lists import PROFILE_LIST
from rostersift.sources.scratch import materialize, scratch_scope
from rostersift.sources.stored_table import StoredTable

PROFILE_SCHEMA = """
    crawl_id bigint, url string, page_no int, card_pos int, name string, location string"""


def save_crawl_profiles(
    pages: DataFrame, crawls: DataFrame, output_folder: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Save each live crawl's profiles as CSV in first-seen order, overwriting the previous list.

    Profiles from dry runs are included in the result but not saved. If all crawls are dry runs,
    the output folder is left unchanged.
    """
    profiles = materialize(get_crawl_profiles(pages, crawls, site), "crawl-profiles")
    _save_live_profiles(profiles, crawls, output_folder)
    return profiles


def parse_pages(
    captures: DataFrame,
    crawls: DataFrame,
    site: Site = DEFAULT_SITE,
    rules: PageRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse captures into page results. Each is parsed once, and only within its crawl's page cap."""
    capped_captures = nullify_html_beyond_caps(ensure_min_partitions(captures), crawls)
    return materialize(extract_results(capped_captures, rules, site), "page-results")


def extract_searches(
    captures: DataFrame,
    crawls: DataFrame,
    output_folder: str,
    dry_run: bool = False,
    max_pages: int | None = None,
    site: Site = DEFAULT_SITE,
    rules: PageRules = DEFAULT_RULES,
) -> DataFrame:
    """Extract profiles from captured HTML and save them as in ``save_crawl_profiles``.

    ``dry_run`` makes every crawl a dry run, and ``max_pages`` overrides every crawl's page cap.
    """
    crawls = crawls.withColumns(
        {
            "dry_run": F.col("dry_run") | F.lit(dry_run),
            "max_pages": F.coalesce(F.lit(max_pages), "max_pages"),
        }
    )
    with scratch_scope(captures.sparkSession) as materialize_output:
        pages = parse_pages(captures, crawls, site, rules)
        profiles = materialize_output(
            get_crawl_profiles(pages, crawls, site), "crawl-profiles"
        )
    _save_live_profiles(profiles, crawls, output_folder)
    return profiles


def open_profiles(spark: SparkSession, folder: str) -> StoredTable:
    """Open the profiles table, keyed by crawl and URL."""
    return StoredTable(spark, folder, PROFILE_SCHEMA, CRAWL_URL_KEY)


def merge_pages(
    table: StoredTable, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Insert and return the new profiles in ``pages``. Existing rows are left unchanged."""
    incoming = deduplicate_per_crawl(pages, site)
    existing = table.matching(pages, ["crawl_id"])
    return table.add(incoming.join(existing, CRAWL_URL_KEY, "left_anti"))


def _save_live_profiles(
    profiles: DataFrame, crawls: DataFrame, output_folder: str
) -> None:
    live_crawls = filter_live_crawls(crawls).select("crawl_id")
    if not live_crawls.isEmpty():
        live_profiles = skew_join(profiles, live_crawls, ["crawl_id"])
        path = PROFILE_LIST.write(live_profiles, output_folder, ["crawl_id", "ordinal"])
        log.info("Profiles saved to %s", path)
