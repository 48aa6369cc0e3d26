import pytest

from rostersift.jobs.extraction import merge_pages, open_profiles, save_crawl_profiles
from rostersift.operators import crawls, profiles
from rostersift.sources.csv_lists import PROFILE_LIST
from tests.support.frames import ORIGIN, to_multiset, table


def page(page_no, *names, **overrides):
    entries = [{"url": f"/in/{name}", "name": name, "location": None} for name in names]
    return {"page_no": page_no, "profiles": entries, "has_next": True} | overrides


def test_cards_are_cleaned_and_deduplicated_per_page(spark):
    entries = [
        {"url": "/in/ann?x=1", "name": "Ann Lee\nEngineer", "location": "Oslo, NO"},
        None,
        {"url": f"{ORIGIN}/in/ann", "name": "Ann again", "location": "Rome"},
        {"url": "/in/ann/", "name": "Bo Ray • 1st", "location": ""},
        {"url": "/company/acme", "name": "Acme", "location": None},
    ]
    cleaned = profiles.deduplicate_per_page(
        table(spark, "page_results", {"profiles": entries})
    )
    assert to_multiset(cleaned, "card_pos", "url", "name", "location") == to_multiset(
        [
            (1, f"{ORIGIN}/in/ann", "Ann Lee", "Oslo, NO"),
            (4, f"{ORIGIN}/in/ann/", "Bo Ray", "Unknown"),
        ]
    )


def test_detects_each_crawl_stop_reason(spark):
    three_pages = [page(1, "a"), page(2, "a"), page(3, "b")]
    cases = [
        ({}, three_pages, ("missing_page", 3, 0)),
        ({}, [page(2, "a")], ("missing_page", 0, 1)),
        (
            {},
            [page(1, "a"), page(3, "b"), page(2**31 - 1, "c")],
            ("missing_page", 1, 2),
        ),
        ({}, [page(1, "a"), page(2), page(3, "b")], ("empty", 1, 2)),
        (
            {},
            [page(1, "a"), page(2, "b", timed_out=True, error="x")],
            ("timeout", 1, 1),
        ),
        ({}, [page(1, "a", error="")], ("error", 0, 1)),
        ({}, [page(1, "a", has_next=None), page(2, "b")], ("last_page", 1, 1)),
        ({"max_pages": 1}, [page(1, "a", has_next=False)], ("cap", 1, 0)),
        ({"max_pages": 0}, three_pages, ("cap", 1, 2)),
        ({"dry_run": True}, three_pages * 2, ("cap", 2, 1)),
        ({}, [page(page_no, "a") for page_no in range(1, 103)], ("cap", 100, 2)),
    ]
    requests = [request | {"crawl_id": n} for n, (request, _, _) in enumerate(cases)]
    pages = [
        row | {"crawl_id": n}
        for n, (_, page_rows, _) in enumerate(cases)
        for row in page_rows
    ]
    stops = crawls.find_crawl_stops(
        table(spark, "page_results", *pages), table(spark, "crawls", *requests)
    )
    assert to_multiset(stops.drop("page_cap")) == to_multiset(
        (n, *case[2]) for n, case in enumerate(cases)
    )


def test_ordinals_and_running_totals_continue_across_blocks(spark):
    page_numbers = range(1, 2 * crawls.PAGES_PER_BLOCK + 50)
    pages = table(
        spark,
        "page_results",
        *(page(n, "same", f"a{n}", f"b{n}") for n in page_numbers),
    )
    request = table(spark, "crawls", {"max_pages": 10**6})
    expected_names = [
        "same",
        *(f"{letter}{n}" for n in page_numbers for letter in "ab"),
    ]
    assert to_multiset(
        crawls.get_crawl_profiles(pages, request), "ordinal", "name"
    ) == to_multiset(enumerate(expected_names, 1))
    progress = crawls.compute_crawl_progress(pages, request)
    assert to_multiset(progress, "page_no", "total_profiles") == to_multiset(
        (n, 2 * n + 1) for n in page_numbers
    )


@pytest.fixture
def two_crawls(spark):
    return table(
        spark, "page_results", page(1, "a", crawl_id=1), page(1, "b", crawl_id=2)
    )


def test_saved_profiles_exclude_dry_run_crawls(spark, two_crawls, tmp_path):
    requests = table(spark, "crawls", {"crawl_id": 1}, {"crawl_id": 2, "dry_run": True})
    output_dir = str(tmp_path / "new" / "folder")
    for _ in range(2):
        assert save_crawl_profiles(two_crawls, requests, output_dir).count() == 2
    assert to_multiset(PROFILE_LIST.read(spark, output_dir)) == to_multiset(
        [("a", f"{ORIGIN}/in/a", "Unknown", 1)]
    )


def test_writes_nothing_when_all_crawls_are_dry_runs(spark, two_crawls, tmp_path):
    request = table(spark, "crawls", {"dry_run": True})
    assert save_crawl_profiles(two_crawls, request, str(tmp_path / "out")).count() == 1
    assert not (tmp_path / "out").exists()


def test_merge_preserves_existing_profiles_and_is_idempotent(spark, tmp_path):
    profile_store = open_profiles(spark, str(tmp_path))
    merge_pages(profile_store, table(spark, "page_results", page(5, "a")))
    batch = table(spark, "page_results", page(1, "a", "b"))
    assert [merge_pages(profile_store, batch).count() for _ in range(2)] == [1, 0]
    assert to_multiset(profile_store.read(), "name", "page_no") == to_multiset(
        [("a", 5), ("b", 1)]
    )
