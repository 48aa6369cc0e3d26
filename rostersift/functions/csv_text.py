"""Column expressions that parse CSV text into records and fields.

The dialect matches the exports: fields are comma-separated and may be double-quoted, with doubled
quotes and line breaks allowed inside. Other quotes, backslashes and text after a closing quote are
literal. Lines end in LF or CRLF. These expressions are needed because Spark's CSV reader cannot
parse a file stored in a column or detect an unterminated quote at end of file. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and data tools write for missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
# Matches an optional BOM at the start of the text, then "%s" lines, including empty ones.
_PREAMBLE = r"(?:\A\x{FEFF}?+(?:[^\n]*+\n?+){%s})?+"
# Skips empty lines and matches the next record, with at most "%s" delimiters.
_RECORD = rf"\G{_PREAMBLE}(?:\r?\n)*+({_FIELD}(?:,{_FIELD}){{0,%s}}+)(?:\r?\n|\z)"


def first_record(text: Column, preamble_lines: int) -> Column:
    """Return the first raw record, or an empty string if it is missing or has an unterminated quote."""
    return F.regexp_extract(text, _RECORD % (preamble_lines, ""), 1)


def scan_records(text: Column, preamble_lines: Column, max_fields: Column) -> Column:
    """Extract raw records, stopping before the first with too many fields or an unterminated quote.

    If the scan reaches the end of the text, the array ends with empty strings; see ``is_scan_complete``.
    """
    return F.regexp_extract_all(
        text, F.format_string(_RECORD, preamble_lines, max_fields - 1), 1
    )


def is_scan_complete(records: Column) -> Column:
    """Return whether ``scan_records`` reached the end of the text without a malformed record."""
    return F.try_element_at(records, F.lit(-1)).eqNullSafe("")


def take_complete_records(text: Column, limit: int | None = None) -> Column:
    """Return the longest prefix made of complete records and empty lines, up to ``limit`` of them."""
    pattern = rf"\A(?:(?!\z){_FIELD}(?:,{_FIELD})*+(?:\r?\n|\z)){{0,{limit or ''}}}+"
    return F.regexp_extract(text, pattern, 0)


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text ends inside a quoted field. It must start at a record boundary."""
    return text.contains('"') & (
        F.octet_length(take_complete_records(text)) < F.octet_length(text)
    )


def split_into_chunks(text: Column, chunk_size: int) -> Column:
    """Split the text into chunks that end at the first line feed after ``chunk_size`` characters."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{chunk_size}}}+[^\n]*+\n?+"), 0)


def count_line_feeds(text: Column) -> Column:
    """Count line feeds, including those inside quoted fields."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))


def skip_lines(text: Column, num_lines: Column) -> Column:
    """Drop the first ``num_lines`` physical lines, regardless of their content."""
    return F.regexp_replace(
        text, F.format_string(r"\A(?:[^\n]*+\n?+){%s}", num_lines), F.lit("")
    )


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def parse_record_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def export_time(text: Column) -> Column:
    """The clock time of text like ``2025-08-14 09:05:00 UTC``; null for anything else."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z")
    return F.when(well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def export_date(text: Column) -> Column:
    """Parse text like ``05 Mar 2021`` as a date; return null if invalid."""
    well_formed = text.rlike(r"\A\d\d [A-Z][a-z]{2} (?!0000)\d{4}\z")
    return F.when(well_formed, F.try_to_date(text, "dd MMM yyyy"))


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
    suffix = F.regexp_extract(field, rf'(?s)\A"{_QUOTED_CONTENT}"(.*)', 1)
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
