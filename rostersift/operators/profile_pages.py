"""Detection of UI controls and connection status in saved profile page visits."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions import decisions
from rostersift.functions.html import is_visible, parse_page_array, element_text
from rostersift.functions.page_rules import (
    DEFAULT_RULES,
    PageRules,
    Pattern,
    any_match,
    first_passing_pattern,
)
from rostersift.operators.spreading import ensure_min_partitions


def with_controls(visits: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Add ``more_visible``, ``connect_visible`` and ``remove_found`` for each visit's page."""
    parsed = ensure_min_partitions(visits).withColumn(
        "pages", parse_page_array(F.col("html"))
    )
    return parsed.select("*", F.inline(_detect_controls(rules))).drop("pages")


def check_visits(
    visits: DataFrame, url: str | None = None, rules: PageRules = DEFAULT_RULES
) -> DataFrame:
    """Determine each visit's connection status and whether the removal or dry run succeeded.

    A removal with no page saved afterwards counts as unverified. A visit with an HTTP error has no
    information about the person and gets no verdict. ``url`` limits the check to one profile.
    The ledger is neither read nor written.
    """
    if url is not None:
        visits = visits.filter(F.col("url") == url)
    pages = parse_page_array(F.col("html"), F.col("html_after"))
    controls_before = F.get("controls", 0)
    controls_after = F.get("controls", 1)
    no_error = F.lit(None).cast("string")
    observations = {
        **{
            name: controls_before[name]
            for name in ("more_visible", "connect_visible", "remove_found")
        },
        "connect_after": controls_after["connect_visible"],
        "more_after": controls_after["more_visible"] | F.col("html_after").isNull(),
        "timed_out": F.lit(False),
        "outer_error": no_error,
        "step_error": no_error,
    }
    return (
        ensure_min_partitions(visits)
        .withColumn("pages", pages)
        .withColumn("controls", _detect_controls(rules))
        .withColumns(observations)
        .withColumn("status", decisions.connection_status())
        .select(
            "visit_id",
            "url",
            "status",
            decisions.succeeded().alias("success"),
            F.when(F.col("status").isNotNull(), decisions.message()).alias("message"),
        )
    )


@functools.cache
def _detect_controls(rules: PageRules) -> Column:
    """Detect the controls on each of the parsed ``pages``. Cached because the expression is large."""
    return F.transform("pages", lambda page: _detect_page_controls(page, rules))


def _detect_page_controls(page: Column, rules: PageRules) -> Column:
    def is_button_visible(_: Pattern, button: Column) -> Column:
        return is_visible(page, button)

    # The Connect button lookup is case-insensitive, but only a case-sensitive match counts.
    def is_visible_case_match(pattern: Pattern, button: Column) -> Column:
        return element_text(page["text"], button).contains(
            pattern.text or ""
        ) & is_visible(page, button)

    return F.struct(
        F.isnotnull(first_passing_pattern(page, rules.more, is_button_visible)).alias(
            "more_visible"
        ),
        F.isnotnull(
            first_passing_pattern(page, rules.connect, is_visible_case_match)
        ).alias("connect_visible"),
        any_match(page, rules.remove).alias("remove_found"),
    )
