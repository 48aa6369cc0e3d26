"""Validation and normalization of profile URLs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    """Networking site settings: the origin for relative links and the profile path marker."""

    origin: str = "https://example.com"
    profile_marker: str = "/in/"

    @property
    def domain(self) -> str:
        """The origin without its scheme and ``www`` prefix."""
        return self.origin.split("://")[-1].removeprefix("www.")


DEFAULT_SITE = Site()


def is_profile_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Check for the profile marker and a ``/`` or ``http`` prefix. Returns null for a null URL."""
    return url.contains(site.profile_marker) & (
        url.startswith("/") | url.startswith("http")
    )


def absolute_url(href: Column, site: Site = DEFAULT_SITE) -> Column:
    """Strip the query string and prepend the site's origin if the link is relative."""
    origin = F.when(href.startswith("/"), site.origin).otherwise("")
    return F.concat(origin, F.substring_index(href, "?", 1))


def normalize_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return the normalized profile URL, or null if the input is not a profile URL.

    Case, host, trailing slash and fragment are preserved, so such variants remain distinct URLs.
    """
    return F.when(is_profile_url(url, site), absolute_url(url, site))


def url_verdict(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Validate a URL and return ``ok``, ``missing``, ``not_a_profile`` or ``bad_start``."""
    return (
        F.when(url.isNull() | (url == ""), "missing")
        .when(~url.contains(site.profile_marker), "not_a_profile")
        .when(~is_profile_url(url, site), "bad_start")
        .otherwise("ok")
    )
