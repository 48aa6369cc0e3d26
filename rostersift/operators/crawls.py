"""Crawls: which of the saved pages count, and the profiles found on those.

A crawl reads its pages from 1 upward. It ends before a page that is missing, timed out, failed or
holds no valid profile, and after a page that reaches the cap or offers no next one. A page of
nothing but known profiles ends nothing. ``pages`` has the shape of the ``page_results`` table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.text import report_line
from rostersift.functions.urls import DEFAULT_SITE, Site, is_profile_url, normalize_url
from rostersift.operators.keyed import can_broadcast, skew_join
from rostersift.operators.ordered import with_window_columns, hot_key_blocks
from rostersift.operators.profiles import (
    deduplicate_per_crawl,
    extract_profile_occurrences,
)
from rostersift.schemas import CRAWL_URL_KEY, PAGE_KEY
from rostersift.sources.scratch import materialize

# The page limits of a crawl that names none.
DEFAULT_PAGE_CAP = 100
DRY_RUN_PAGE_CAP = 2
# The most pages of one crawl that a task numbers or sums up.
PAGES_PER_BLOCK = 1024

_CRAWL_KEY = ["crawl_id"]


def page_cap() -> Column:
    """The page limit of a ``crawls`` row."""
    default = F.when(F.col("dry_run"), DRY_RUN_PAGE_CAP).otherwise(DEFAULT_PAGE_CAP)
    return F.coalesce("max_pages", default)


def infer_crawls(pages: DataFrame) -> DataFrame:
    """A live crawl with the default cap for each ``crawl_id``, where no requests were recorded."""
    return (
        pages.select(_CRAWL_KEY)
        .distinct()
        .withColumns({"dry_run": F.lit(False), "max_pages": F.lit(None).cast("int")})
    )


def filter_live_crawls(crawls: DataFrame) -> DataFrame:
    """The crawls that are no dry runs."""
    return crawls.filter(~F.col("dry_run"))


def nullify_html_beyond_caps(captures: DataFrame, crawls: DataFrame) -> DataFrame:
    """The captures, without the HTML of pages that no cap lets a crawl reach.

    The HTML is not shuffled for this. If the crawls are too many to broadcast, their highest cap
    stands for all. It only saves parsing: the caps themselves are applied when the pages are read.
    """
    caps = crawls.select(
        "crawl_id", F.greatest(page_cap(), F.lit(1)).alias("last_page")
    )
    count, highest = caps.agg(F.count("*"), F.max("last_page")).first()
    last_page = F.lit(highest)
    if can_broadcast(crawls.sparkSession, count):
        captures = captures.join(F.broadcast(caps), _CRAWL_KEY, "left")
        last_page = F.col("last_page")
    html = F.when(F.col("page_no").between(1, last_page), F.col("html"))
    return captures.withColumn("html", html).drop("last_page")


def find_crawl_stops(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """For each crawl with saved pages: why it ended, and how many pages it read and left unused.

    The cap is tested after a page is read, so a cap of 0 still reads page 1.
    """
    columns = ["crawl_id", "page_cap", "stop_reason", "pages_read", "pages_unused"]
    return _with_crawl_stops(pages, crawls, site).select(columns)


def pages_read(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """The pages up to the end of their crawl, each with the columns of that crawl."""
    # As an outer join this cannot broadcast the pages, which are far larger than their files.
    with_end = skew_join(
        pages, _with_crawl_stops(pages, crawls, site), _CRAWL_KEY, "left"
    )
    return with_end.filter(F.col("page_no").between(1, F.zeroifnull("pages_read")))


def get_crawl_profiles(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Each crawl's distinct profiles, numbered in the order in which it first saw them."""
    first_seen = deduplicate_per_crawl(pages_read(pages, crawls, site), site)
    order = [F.col("page_no"), F.col("card_pos")]
    block = _page_blocks(crawls)
    numbered = with_window_columns(
        first_seen, _CRAWL_KEY, order, block, totals={"ordinal": F.lit(1)}
    )
    return numbered.select(
        *CRAWL_URL_KEY, "name", "location", "page_no", F.col("ordinal").cast("int")
    )


def compute_crawl_progress(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """For every page read: its profiles, how many were new, and the crawl's total so far."""
    urls = F.transform("profiles.url", lambda url: normalize_url(url, site))
    is_page = F.col("url").isNull()
    # Each page travels along as one row without a URL, so that a page with nothing new is kept.
    per_page = (
        pages_read(pages, crawls, site)
        .select(*PAGE_KEY, F.array_union(urls, F.array(F.lit(None))).alias("urls"))
        .select(
            *PAGE_KEY,
            (F.size("urls") - 1).cast("bigint").alias("profile_count"),
            "urls",
        )
        .withColumn("url", F.explode_outer("urls"))
        .groupBy(*CRAWL_URL_KEY, F.when(is_page, F.col("page_no")))
        .agg(
            F.min("page_no").alias("page_no"),
            F.max("profile_count").alias("profile_count"),
        )
        .groupBy(PAGE_KEY)
        .agg(
            F.max(F.when(is_page, F.col("profile_count"))).alias("profile_count"),
            F.count("url").alias("new_profiles"),
        )
    )
    totals = {"total_profiles": F.col("new_profiles")}
    return with_window_columns(
        per_page, _CRAWL_KEY, [F.col("page_no")], _page_blocks(crawls), totals=totals
    )


def count_profiles_by_location(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """How each crawl's profiles divide over locations, to check a regional search."""
    counts = (
        deduplicate_per_crawl(pages_read(pages, crawls, site), site)
        .groupBy("crawl_id", "location")
        .agg(F.count("*").alias("profile_count"))
    )
    totals = counts.groupBy(_CRAWL_KEY).agg(F.sum("profile_count").alias("total"))
    share = F.col("profile_count") / F.col("total")
    return (
        skew_join(counts, totals, _CRAWL_KEY)
        .withColumn("crawl_share", share)
        .drop("total")
    )


def get_discovered_urls(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Account, URL, crawl, its start, page and card each time a live crawl saw a profile."""
    page = ["account_id", *PAGE_KEY, "started_at"]
    found = extract_profile_occurrences(
        pages_read(pages, filter_live_crawls(crawls), site), site, page
    )
    return found.select(*page, "card_pos", "url")


def count_profiles_per_crawl(profiles: DataFrame, crawls: DataFrame) -> DataFrame:
    """How many rows of ``crawl_profiles`` each crawl has, 0 included."""
    counts = profiles.groupBy(_CRAWL_KEY).agg(F.count("*").alias("profiles"))
    return (
        crawls.select(_CRAWL_KEY).join(counts, _CRAWL_KEY, "left").fillna(0, "profiles")
    )


def format_report_lines(profiles: DataFrame) -> DataFrame:
    """The numbered, fixed-width listing of the rows of ``crawl_profiles``."""
    line = report_line(F.col("ordinal"), F.col("name"), F.col("location"), F.col("url"))
    return profiles.select("crawl_id", "ordinal", line.alias("line"))


def diff_crawls(
    pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Who ``appeared``, ``disappeared`` or ``changed`` since the account last ran the same search.

    Dry runs and crawls that found nobody are passed over.
    """
    found = deduplicate_per_crawl(
        pages_read(pages, filter_live_crawls(crawls), site), site
    )
    profiles = materialize(
        found.select(*CRAWL_URL_KEY, F.struct("name", "location").alias("shown")),
        "crawl-profiles",
    )
    search = ["account_id", "search_url"]
    order = [F.col("crawl_id")]
    pairs = with_window_columns(
        crawls.join(profiles.select(_CRAWL_KEY).distinct(), _CRAWL_KEY),
        search,
        order,
        hot_key_blocks(crawls, search, order),
        previous={"previous_crawl_id": F.col("crawl_id")},
    ).filter(F.col("previous_crawl_id").isNotNull())
    pairs = pairs.select("crawl_id", "previous_crawl_id")

    new = skew_join(profiles.withColumnRenamed("shown", "new"), pairs, _CRAWL_KEY)
    earlier = profiles.withColumnsRenamed(
        {"crawl_id": "previous_crawl_id", "shown": "old"}
    )
    old = skew_join(earlier, pairs, ["previous_crawl_id"])
    change = (
        F.when(F.col("old").isNull(), "appeared")
        .when(F.col("new").isNull(), "disappeared")
        .otherwise("changed")
    )
    return (
        new.join(old, [*CRAWL_URL_KEY, "previous_crawl_id"], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *CRAWL_URL_KEY,
            "previous_crawl_id",
            change.alias("change"),
            F.col("old.name").alias("old_name"),
            F.col("new.name").alias("new_name"),
            F.col("old.location").alias("old_location"),
            F.col("new.location").alias("new_location"),
        )
    )


def _with_crawl_stops(pages: DataFrame, crawls: DataFrame, site: Site) -> DataFrame:
    """The crawls that have saved pages, with the columns of ``crawl_stops`` added."""
    last_allowed = F.greatest(page_cap(), F.lit(1))
    readable = F.col("stop.page_no") - (F.col("stop.reason") != "last_page").cast("int")
    read = F.least(readable, last_allowed)
    end = {
        "page_cap": page_cap(),
        "stop_reason": F.when(readable >= last_allowed, "cap").otherwise(
            F.col("stop.reason")
        ),
        "pages_read": read.cast("int"),
        "pages_unused": (F.col("pages_saved") - read).cast("int"),
    }
    return (
        _find_first_stops(pages, site)
        .join(crawls, _CRAWL_KEY)
        .withColumns(end)
        .drop("stop")
    )


def _find_first_stops(pages: DataFrame, site: Site) -> DataFrame:
    """Per crawl, its number of saved pages and the first ``stop`` if it had no cap.

    Every page asks for page 1 and for its successor. A number that is asked for but not saved is a
    gap, so two aggregations find the stop without sorting a crawl in one task.
    """
    has_profile = F.exists("profiles.url", lambda url: is_profile_url(url, site))
    own_reason = (
        F.when(F.col("timed_out"), "timeout")
        .when(F.col("error").isNotNull(), "error")
        .when(~has_profile.eqNullSafe(True), "empty")
        .when(~F.col("has_next").eqNullSafe(True), "last_page")
    )
    saved_no = F.col("saved_no")
    is_saved = F.col("page_no") == saved_no
    reason = F.when(F.col("saved"), F.col("reason")).otherwise("missing_page")
    stop = F.when(
        (F.col("page_no") >= 1) & reason.isNotNull(),
        F.struct("page_no", reason.alias("reason")),
    )
    return (
        pages.withColumns(
            {"saved_no": F.col("page_no").cast("bigint"), "reason": own_reason}
        )
        .withColumn("page_no", F.explode(F.array(saved_no, saved_no + 1, F.lit(1))))
        .groupBy(PAGE_KEY)
        .agg(
            F.bool_or(is_saved).alias("saved"),
            F.max(F.when(is_saved, F.col("reason"))).alias("reason"),
        )
        .groupBy(_CRAWL_KEY)
        .agg(F.count_if("saved").alias("pages_saved"), F.min(stop).alias("stop"))
    )


def _page_blocks(crawls: DataFrame) -> Column | None:
    """Blocks of consecutive pages, or None if no crawl's cap lets it outgrow one."""
    if crawls.filter(page_cap() > PAGES_PER_BLOCK).isEmpty():
        return None
    return F.floor(F.col("page_no") / PAGES_PER_BLOCK)
