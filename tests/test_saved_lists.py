"""Tests for loading saved search pages into the ledger. Inline HTML is synthetic."""

from rostersift.functions.statuses import RECOGNIZED_STATUSES
from rostersift.jobs.ledger import import_log, open_ledger
from rostersift.jobs.saved_lists import queue_current_lists
from rostersift.operators import search_pages
from rostersift.operators.crawls import nullify_html_beyond_caps
from rostersift.operators.keyed import MAX_BROADCAST_ROWS_SETTING
from rostersift.plans.ledger import saved_lists_to_ledger
from rostersift.plans.pages import search_extraction_job
from rostersift.sources.versions import get_current_version
from tests.support.frames import ORIGIN, to_multiset, read_rows, settings, table

CARD_TEMPLATE = (
    '<div data-view-name="people-search-result"><a href="/in/{0}">{0}</a></div>'
)


def page(crawl_id, names, **columns):
    html = f"<main>{''.join(map(CARD_TEMPLATE.format, names))}</main>"
    return {"crawl_id": crawl_id, "url": "search", "html": html} | columns


def test_queues_only_latest_list_per_search(spark, tmp_path):
    search_urls = {1: "x", 2: "x", 3: "x", 4: "x", 5: "y", 6: "y", 7: "z"}
    crawls = [
        {"crawl_id": n, "search_url": url, "dry_run": n == 3}
        for n, url in search_urls.items()
    ]
    captures = [
        *(page(1, "abc"), page(2, "bde"), page(2, "bde"), page(3, "f")),
        *(page(4, "g", http_status=429), page(5, "h"), page(6, ""), page(7, "c")),
    ]
    statuses = {"a": "done", "d": "success", "e": None}
    log_rows = [
        {"url": f"{ORIGIN}/in/{name}", "status": status}
        for name, status in statuses.items()
    ]
    ledger = open_ledger(spark, f"{tmp_path}/ledger")
    import_log(ledger, table(spark, "status_log", *log_rows))
    tables = table(spark, "captures", *captures), table(spark, "crawls", *crawls)

    outcomes = queue_current_lists(ledger, *tables, str(tmp_path)).collect()
    assert sorted((row.url[-1], *row[2:]) for row in outcomes) == [
        ("a", 1, "dropped", "done"),
        ("b", 2, "enqueued", "pending"),
        ("c", 7, "enqueued", "pending"),
        ("d", 2, "known", "success"),
        ("e", 2, "enqueued", "pending"),
        ("h", 5, "dropped", None),
    ]
    totals_df = spark.read.parquet(get_current_version(spark, f"{tmp_path}/totals"))
    assert dict(totals_df.collect()) == {1: 3, 2: 3, 3: 1, 4: 0, 5: 1, 6: 0, 7: 1}

    version = ledger.version()
    queue_current_lists(ledger, *tables, str(tmp_path))
    assert ledger.version() == version


def test_saved_lists_to_ledger_matches_reference(spark, sample_dir):
    crawls = {
        row["crawl_id"]: row
        for row in read_rows(sample_dir, "crawls")
        if not row["dry_run"]
    }
    saved_crawl_ids = crawls.keys() & {
        row["crawl_id"]
        for row in read_rows(sample_dir, "captures")
        if row["page_no"] == 1 and (row["http_status"] or 0) < 400
    }
    latest_crawl_ids = {
        (crawls[n]["account_id"], crawls[n]["search_url"]): n
        for n in sorted(saved_crawl_ids)
    }
    log_rows = sorted(
        read_rows(sample_dir, "status_log"), key=lambda entry: entry["seq"]
    )
    statuses = {
        (entry["account_id"], entry["url"]): entry["status"] for entry in log_rows
    }
    crawl_ids_by_key = {}
    for row in search_extraction_job(spark, sample_dir).collect():
        if row.crawl_id in saved_crawl_ids:
            crawl_ids_by_key.setdefault(
                (crawls[row.crawl_id]["account_id"], row.url), set()
            ).add(row.crawl_id)

    def reference_outcome(key):
        if crawl_ids_by_key[key].isdisjoint(latest_crawl_ids.values()):
            return "dropped", statuses.get(key)
        is_known = statuses.get(key) in RECOGNIZED_STATUSES
        return ("known", statuses[key]) if is_known else ("enqueued", "pending")

    expected = [
        (*key, max(crawl_ids), *reference_outcome(key))
        for key, crawl_ids in crawl_ids_by_key.items()
    ]
    assert {row[3] for row in expected} == {"dropped", "known", "enqueued"}
    assert to_multiset(saved_lists_to_ledger(spark, sample_dir)) == to_multiset(
        expected
    )


def test_capped_and_failed_pages_are_not_parsed(spark):
    page_overrides = [{}, {"timed_out": True}, {"http_status": 500}, {}, {}, {}]
    rows = [
        page(1, "a", page_no=page_no, **overrides)
        for page_no, overrides in enumerate(page_overrides, 1)
    ]
    crawls_df = table(
        spark, "crawls", {"max_pages": 4}, {"crawl_id": 2, "max_pages": 5}
    )

    def get_parsed_page_numbers():
        captures_df = nullify_html_beyond_caps(
            table(spark, "captures", *rows), crawls_df
        )
        results = search_pages.extract_results(captures_df).collect()
        return sorted(row.page_no for row in results if row.profiles)

    assert get_parsed_page_numbers() == [1, 4]
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: "1"}):
        assert get_parsed_page_numbers() == [1, 4, 5]


def test_extract_cards_tolerates_svg_icons_and_misplaced_td_tags(spark):
    html = page(1, "ab")["html"].replace("</a>", "</a><svg><title /></svg><td>")
    cards_df = search_pages.extract_cards(table(spark, "captures", {"html": html}))
    assert to_multiset(cards_df, "card_pos", "name") == to_multiset(
        [(1, "a"), (2, "b")]
    )
