"""Quarantine failed search page captures and save the missed profiles for review."""

from pyspark.sql import DataFrame

from rostersift.functions.page_rules import DEFAULT_RULES, PageRules
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.jobs.reports import alongside, log, save_report
from rostersift.operators.crawls import filter_live_crawls
from rostersift.operators.keyed import skew_join
from rostersift.operators.page_recovery import (
    get_failed_pages,
    find_missed_profiles,
    build_recovery_report,
    classify_captures,
)
from rostersift.schemas import PAGE_KEY
from rostersift.sources.csv_lists import PROFILE_LIST
from rostersift.sources.scratch import materialize, scratch_scope


def recover_pages(
    captures: DataFrame,
    crawls: DataFrame,
    output_folder: str,
    site: Site = DEFAULT_SITE,
    rules: PageRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each captured page and return its verdict and profile counts.

    Writes two outputs: ``set_aside``, a table of failed pages, and ``recovered``, a CSV list of the
    profiles that live crawls missed, in first-seen order. The list has the same format as the
    extractor's output and can be queued the same way after review. Use a different output folder
    from the extractor's. A rerun overwrites both outputs.
    """
    spark = captures.sparkSession
    with scratch_scope(spark) as persist_result:
        pages = materialize(classify_captures(captures, rules, site), "triaged-pages")
        with alongside(
            spark, save_report, get_failed_pages(pages), f"{output_folder}/set_aside"
        ):
            missed = materialize(
                find_missed_profiles(pages, crawls, site), "missed-profiles"
            )
            recovered = skew_join(
                missed, filter_live_crawls(crawls).select("crawl_id"), ["crawl_id"]
            )
            path = PROFILE_LIST.write(
                recovered, f"{output_folder}/recovered", [*PAGE_KEY, "card_pos"]
            )
            log.info("Recovered profiles saved to %s", path)
            return persist_result(
                build_recovery_report(pages, missed), "recovery-report"
            )
