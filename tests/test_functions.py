from datetime import date, datetime

from pyspark.sql import functions as F

from rostersift.functions import csv_text, html, http, statuses, text, urls
from tests.support.frames import ORIGIN


def assert_maps(spark, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_normalize_url_makes_urls_absolute_and_strips_query(spark):
    expected = {
        "/in/ann": f"{ORIGIN}/in/ann",
        "/in/bo?a=1?b": f"{ORIGIN}/in/bo",
        "http://Other.org/in/Cy/#top": "http://Other.org/in/Cy/#top",
        "/x?u=/in/a": f"{ORIGIN}/x",
        "/company/acme": None,
        "www.example.com/in/a": None,
        "": None,
        None: None,
    }
    assert_maps(spark, urls.normalize_url, expected)


def test_url_verdict_returns_rejection_reason(spark):
    expected = {
        None: "missing",
        "": "missing",
        "/IN/a": "not_a_profile",
        " /in/a": "bad_start",
        "/in/a": "ok",
    }
    assert_maps(spark, urls.url_verdict, expected)


def test_site_origin_and_profile_marker_are_configurable(spark):
    site = urls.Site("https://www.people.test", "/u/")
    expected = {"/u/a?x": "https://www.people.test/u/a", "/in/a": None}
    assert_maps(spark, lambda url: urls.normalize_url(url, site), expected)
    assert site.domain == "people.test"


def test_clean_name_strips_badges_extra_lines_and_padding(spark):
    expected = {
        "Ann Lee": "Ann Lee",
        "Ann Lee • 1st": "Ann Lee",
        "Ann Lee\r\nEngineer • 2nd": "Ann Lee",
        "\xa0Ann  Lee\u3000": "Ann  Lee",
        "\nAnn": "",
        None: "",
    }
    assert_maps(spark, text.clean_name, expected)


def test_loose_name_normalizes_case_whitespace_and_unicode_but_preserves_accents(spark):
    expected = {" BO\xa0\tBE\u0301 ": "bo bé", "Bo Be": "bo be", "": "", None: None}
    assert_maps(spark, text.loose_name, expected)


def test_distinct_words_deduplicates_and_maps_links_to_one_token(spark):
    expected = {
        "Café, café: a 2nd https://x.test/a?b": ["café", "nd", "weblink"],
        "": [],
    }
    assert_maps(spark, text.distinct_words, expected)


def test_contains_phrase_matches_literally_across_spaces_but_not_newlines(spark):
    expected = {"an A.\\E \t(É here": True, "ax\\E (é": False, "a.\\E\n(é": False}
    assert_maps(spark, lambda value: html.contains_phrase(value, "a.\\E (é"), expected)


def test_report_line_pads_by_code_points_without_truncating(spark):
    expected = {
        name: f"   7. {name:40} | {'Oslo':30} | /in/a"
        for name in ("Ed 🌱", "", "100%s", "x" * 45)
    }
    location, url = F.lit("Oslo"), F.lit("/in/a")
    assert_maps(
        spark, lambda name: text.report_line(F.lit(7), name, location, url), expected
    )


def test_only_exact_statuses_are_recognized(spark):
    expected = {
        "success": "success",
        "SUCCESS": None,
        "done": None,
        "": None,
        None: None,
    }
    assert_maps(spark, statuses.recognized, expected)


def test_http_error_message_explains_common_errors(spark):
    expected = {
        404: "HTTP 404 error when accessing /in/100%",
        429: "HTTP 429 error when accessing /in/100% - Rate limited (too many requests)",
    }
    assert_maps(
        spark,
        lambda status: http.http_error_message(status, F.lit("/in/100%")),
        expected,
    )


def test_export_time_requires_valid_timestamp_in_exact_format(spark):
    malformed = [
        "2025-02-29 09:05:00 UTC",
        "2025-08-14 24:00:00 UTC",
        "2025-08-14 09:05:60 UTC",
        "2025-8-14 09:05:00 UTC",
        "2025-08-14 09:05:00",
        "2025-08-14 09:05:00 UTC\n",
    ]
    expected = {"2024-02-29 09:05:00 UTC": datetime(2024, 2, 29, 9, 5)} | dict.fromkeys(
        malformed
    )
    assert_maps(spark, csv_text.export_time, expected)


def test_export_date_requires_valid_date_in_exact_format(spark):
    malformed = [
        "31 Apr 2021",
        "5 Mar 2021",
        "05 MAR 2021",
        "05 Foo 2021",
        " 05 Mar 2021",
    ]
    expected = {"05 Mar 2021": date(2021, 3, 5)} | dict.fromkeys(malformed)
    assert_maps(spark, csv_text.export_date, expected)


def test_rendered_text_preserves_line_breaks_and_non_breaking_spaces(spark):
    assert_maps(
        spark, html.rendered_text, {"\n a \t b \n \n\xa0c \n": "a b\n\xa0c", " ": ""}
    )


def test_utf16_length_counts_emoji_as_two_code_units(spark):
    assert_maps(spark, html.utf16_length, {"é🌱": 3, "": 0})
