"""Queries on stored crawl extraction results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.jobs.extraction import merge_pages, open_profiles, save_crawl_profiles
from rostersift.operators import crawls, profiles
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables

_CRAWLED = ("page_results", "crawls")


def crawl_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's cleaned, deduplicated profiles, saving those of live crawls as CSV."""
    tables = load_tables(spark, data_dir, *_CRAWLED)
    return save_crawl_profiles(*tables, new_scratch_path(spark, "profiles"))


def page_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid profiles, cleaned and deduplicated within each page."""
    return profiles.deduplicate_per_page(*load_tables(spark, data_dir, "page_results"))


def crawl_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pages read and the stop reason for each crawl."""
    return crawls.find_crawl_stops(*load_tables(spark, data_dir, *_CRAWLED))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new profiles on each page read, with a running total per crawl."""
    return crawls.compute_crawl_progress(*load_tables(spark, data_dir, *_CRAWLED))


def crawl_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each crawl's profiles as numbered, fixed-width report lines."""
    return crawls.format_report_lines(
        crawls.get_crawl_profiles(*load_tables(spark, data_dir, *_CRAWLED))
    )


def profiles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's profiles by location."""
    return crawls.count_profiles_by_location(*load_tables(spark, data_dir, *_CRAWLED))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each crawl's profiles against the previous crawl of the same search."""
    return crawls.diff_crawls(*load_tables(spark, data_dir, *_CRAWLED))


def merge_profiles(
    spark: SparkSession, data_dir: str, last_stored_page: int = 2
) -> DataFrame:
    """Store profiles from the first pages, merge in the later pages, and flag the inserted rows."""
    (pages,) = load_tables(spark, data_dir, "page_results")
    profile_table = open_profiles(spark, new_scratch_path(spark, "profiles"))
    is_stored = F.col("page_no") <= last_stored_page
    stored = merge_pages(profile_table, pages.filter(is_stored)).withColumn(
        "added", F.lit(False)
    )
    added = merge_pages(profile_table, pages.filter(~is_stored)).withColumn(
        "added", F.lit(True)
    )
    return stored.union(added).drop("page_no", "card_pos")
