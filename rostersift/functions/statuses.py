"""Ledger status values, and predicates for outstanding and finished work."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values as stored in the ledger.
CONNECTED = "connected"
NOT_CONNECTED = "not_connected"
UNKNOWN = "unknown"
PENDING = "pending"
SUCCESS = "success"
FAILED = "failed"

RECOGNIZED_STATUSES = (CONNECTED, NOT_CONNECTED, UNKNOWN, PENDING, SUCCESS, FAILED)


def recognized(status: Column) -> Column:
    """Return the status if it is recognized, otherwise null."""
    return F.when(status.isin(*RECOGNIZED_STATUSES), status)


def is_outstanding(status: Column) -> Column:
    """Return whether a row still needs processing. Failures are retried indefinitely."""
    return status.isNull() | status.isin(PENDING, FAILED)


def is_finished(status: Column) -> Column:
    """Return whether the person is no longer in the contact list. Never null."""
    return status.isNotNull() & status.isin(SUCCESS, NOT_CONNECTED)
