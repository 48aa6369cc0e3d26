"""Column expressions that detect HTTP errors and format their messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400

# Explanations appended to the error message for these status codes.
STATUS_LABELS = {
    403: "Access forbidden (may be rate limited or blocked)",
    429: "Rate limited (too many requests)",
    500: "Server error",
    503: "Service unavailable",
}


def is_http_error(status: Column) -> Column:
    """Return whether the status code is an HTTP error. A null status is not an error."""
    return status.isNotNull() & (status >= FIRST_ERROR_STATUS)


def http_error_message(status: Column, url: Column) -> Column:
    """Format an HTTP error message, with an explanation for common status codes."""
    labels = F.create_map(
        *(F.lit(part) for entry in STATUS_LABELS.items() for part in entry)
    )
    summary = F.format_string("HTTP %d error when accessing %s", status, url)
    return F.concat_ws(" - ", summary, F.try_element_at(labels, status))
