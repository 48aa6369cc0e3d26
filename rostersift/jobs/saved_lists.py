"""Pass the extractor's saved lists to the loader, queuing only the current list for each search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.http import is_http_error
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.jobs.extraction import parse_pages
from rostersift.jobs.ledger import queue_saved_profiles
from rostersift.jobs.reports import save_report
from rostersift.operators.crawls import (
    get_crawl_profiles,
    filter_live_crawls,
    count_profiles_per_crawl,
    format_report_lines,
)
from rostersift.operators.keyed import skew_join
from rostersift.schemas import ACCOUNT_URL_KEY
from rostersift.sources.csv_lists import PROFILE_LIST
from rostersift.sources.scratch import materialize, scratch_scope
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.versions import list_live_versions

_SEARCH_KEY = ["account_id", "search_url"]


def queue_current_lists(
    ledger: StoredTable,
    captures: DataFrame,
    crawls: DataFrame,
    output_folder: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Extract profiles from all crawls, save the lists as CSV, and queue the saved profiles.

    The latest list for each search supersedes earlier ones, even if it is empty. Writes ``lists``
    to the output folder, plus a numbered ``listing`` and ``totals`` per crawl, including dry runs.

    Returns one row per account and listed URL, with its latest ``crawl_id``, its resulting ledger
    ``status`` and the ``action``: ``dropped`` (by a later list), ``known`` or ``enqueued``.
    """
    folder = f"{output_folder}/lists"
    with scratch_scope(ledger.spark) as persist_result:
        profiles = get_crawl_profiles(parse_pages(captures, crawls, site), crawls, site)
        profiles = materialize(profiles, "crawl-profiles")
        save_report(format_report_lines(profiles), f"{output_folder}/listing")
        save_report(
            count_profiles_per_crawl(profiles, crawls), f"{output_folder}/totals"
        )

        entries = skew_join(
            profiles,
            materialize(_get_crawls_to_save(captures, crawls), "lists"),
            ["crawl_id"],
        )
        sort_cols = ["crawl_id", "ordinal"]
        # Write superseded lists only to a new folder: a rerun must not make them briefly current.
        if not list_live_versions(ledger.spark, folder):
            PROFILE_LIST.write(entries.filter(~F.col("is_current")), folder, sort_cols)
        PROFILE_LIST.write(entries.filter("is_current"), folder, sort_cols)
        decisions = queue_saved_profiles(ledger, folder, crawls).decisions

        enqueued = F.col("enqueued")
        action = (
            F.when(enqueued.isNull(), "dropped")
            .when(enqueued, "enqueued")
            .otherwise("known")
        )
        outcomes = (
            entries.groupBy(ACCOUNT_URL_KEY)
            .agg(F.max("crawl_id").alias("crawl_id"))
            .join(decisions.select(*ACCOUNT_URL_KEY, enqueued), ACCOUNT_URL_KEY, "left")
            .join(
                ledger.near(entries).select(*ACCOUNT_URL_KEY, "status"),
                ACCOUNT_URL_KEY,
                "left",
            )
            .select(*ACCOUNT_URL_KEY, "crawl_id", action.alias("action"), "status")
        )
        return persist_result(outcomes, "list-outcomes")


def _get_crawls_to_save(captures: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return live crawls whose first page had no HTTP error, flagging the latest per search."""
    has_error = is_http_error(F.col("http_status")).eqNullSafe(True)
    valid_ids = (
        captures.filter((F.col("page_no") == 1) & ~has_error)
        .select("crawl_id")
        .distinct()
    )
    valid_crawls = filter_live_crawls(crawls).join(valid_ids, "crawl_id")
    latest_crawls = valid_crawls.groupBy(_SEARCH_KEY).agg(
        F.max("crawl_id").alias("newest")
    )
    is_current = F.col("crawl_id") == F.col("newest")
    return skew_join(valid_crawls, latest_crawls, _SEARCH_KEY).select(
        "crawl_id", "account_id", is_current.alias("is_current")
    )
