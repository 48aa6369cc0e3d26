"""Column expressions for cleaning names and locations and formatting report lines."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Separator between a name and its badge, as in "Ann Lee • 1st".
BADGE_SEPARATOR = "•"
UNKNOWN_LOCATION = "Unknown"


def trim_space(text: Column) -> Column:
    """Trim all Unicode whitespace; ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_space(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def distinct_words(text: Column) -> Column:
    """Tokenize into distinct lowercase words of two or more letters. URLs become ``weblink``."""
    normalized = F.regexp_replace(F.lower(text), r"https?://\S+", " weblink ")
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Build a contact's name as used in messages. Null if either part is null, so it never matches."""
    return F.concat(first_name, F.lit(" "), last_name)


def loose_name(name: Column) -> Column:
    """Normalize a name's case, whitespace and Unicode composition for matching."""

    # Spark has no function for Unicode normalization.
    @F.arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text).lower()
            for text in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    non_ascii_name = F.when(name.rlike(r"\P{ASCII}"), F.make_valid_utf8(name))
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a join's null check.
    return collapse_space(
        F.coalesce(normalize.asNondeterministic()(non_ascii_name), F.lower(name))
    )


def strip_badge(text: Column) -> Column:
    """Return the trimmed text before the first badge separator."""
    return trim_space(F.substring_index(text, BADGE_SEPARATOR, 1))


def clean_name(text: Column) -> Column:
    """Return the first line of a display name without its badge, or an empty string for null."""
    return strip_badge(F.substring_index(null_to_empty(text), "\n", 1))


def location_or_unknown(location: Column) -> Column:
    """Replace a null or empty location with ``Unknown``."""
    return F.coalesce(F.nullif(location, F.lit("")), F.lit(UNKNOWN_LOCATION))


def report_line(ordinal: Column, name: Column, location: Column, url: Column) -> Column:
    """Format one line of the fixed-width profile listing. Long values are never truncated."""
    return F.format_string(
        "%4d. %s | %s | %s", ordinal, _pad(name, 40), _pad(location, 30), url
    )


def _pad(text: Column, width: int) -> Column:
    # "%-40s" would count UTF-16 code units, which misaligns names with emoji.
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")
