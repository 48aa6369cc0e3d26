"""Decision table that classifies a removal attempt from the observed profile state.

The expressions reference the observation columns of the ``attempts`` table by name. Batch jobs,
streaming jobs and the verification of saved visits all share these rules.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersift.functions.http import FIRST_ERROR_STATUS, http_error_message
from rostersift.functions.statuses import (
    CONNECTED,
    FAILED,
    NOT_CONNECTED,
    SUCCESS,
    UNKNOWN,
)

SKIPPED = "skipped"
TIMEOUT = "timeout"
ABORTED = "aborted"
COUNTED_OUTCOMES = (SUCCESS, FAILED, SKIPPED)


class DecisionRule(NamedTuple):
    """One row of the decision table. ``status`` is the connection's state before the attempt."""

    name: str
    condition: str
    status: str | None
    outcome: str


# Rules are evaluated in order and the first match applies. Unobserved (null) flags count as false.
DECISION_RULES = (
    DecisionRule("http_error", f"http_status >= {FIRST_ERROR_STATUS}", None, ABORTED),
    DecisionRule("timeout", "timed_out", None, TIMEOUT),
    DecisionRule("unexpected_error", "outer_error IS NOT NULL", None, FAILED),
    DecisionRule("step_error", "step_error IS NOT NULL", UNKNOWN, FAILED),
    DecisionRule(
        "not_connected",
        "more_visible IS NOT TRUE AND connect_visible",
        NOT_CONNECTED,
        SKIPPED,
    ),
    DecisionRule("status_unknown", "more_visible IS NOT TRUE", UNKNOWN, FAILED),
    DecisionRule("no_remove_option", "remove_found IS NOT TRUE", CONNECTED, FAILED),
    DecisionRule("would_remove", "dry_run", CONNECTED, SUCCESS),
    DecisionRule(
        "removed", "connect_after OR more_after IS NOT TRUE", CONNECTED, SUCCESS
    ),
    DecisionRule("not_verified", "TRUE", CONNECTED, FAILED),
)

# The message recorded for each rule. The two error messages are prefixes for the error text.
MESSAGES = {
    "timeout": "Timeout after 90.0s",
    "unexpected_error": "Unexpected error: ",
    "step_error": "Error: ",
    "not_connected": "Already not connected",
    "status_unknown": "Could not determine connection status",
    "no_remove_option": "Could not find 'Remove connection' option",
    "would_remove": "[DRY RUN] Successfully found all selectors - would remove connection",
    "removed": "Successfully removed",
    "not_verified": "Removal verification failed",
}

# The ledger status written for each outcome. Aborted attempts do not update the ledger.
LEDGER_STATUS_BY_OUTCOME = {
    SUCCESS: SUCCESS,
    SKIPPED: NOT_CONNECTED,
    FAILED: FAILED,
    TIMEOUT: FAILED,
}


def connection_status() -> Column:
    """Return the connection status before the attempt, or null if it ended before the check."""
    return _evaluate_rules(lambda rule: rule.status)


def succeeded() -> Column:
    """Return whether the removal or dry run succeeded, or null if it ended before the status check."""
    return _evaluate_rules(
        lambda rule: rule.outcome == SUCCESS if rule.status else None
    )


def outcome() -> Column:
    """Return the attempt's outcome: success, failed, skipped, timeout or aborted."""
    return _evaluate_rules(lambda rule: rule.outcome)


def failure_reason() -> Column:
    """Return the matching rule's name, or null if the attempt succeeded or was skipped."""
    return _evaluate_rules(
        lambda rule: None if rule.outcome in (SUCCESS, SKIPPED) else rule.name
    )


def message() -> Column:
    """Return the message to record for the attempt."""
    messages = MESSAGES | {
        "http_error": http_error_message(F.col("http_status"), F.col("url")),
        "unexpected_error": F.concat(
            F.lit(MESSAGES["unexpected_error"]), "outer_error"
        ),
        "step_error": F.concat(F.lit(MESSAGES["step_error"]), "step_error"),
    }
    return _evaluate_rules(lambda rule: messages[rule.name])


def ledger_status_to_write() -> Column:
    """Return the status to write to the ledger, or null to skip the write.

    Dry runs also update the ledger, except for contacts that are still connected, which must
    stay queued for the live run.
    """

    def get_ledger_status(rule: DecisionRule) -> Column | str | None:
        status = LEDGER_STATUS_BY_OUTCOME.get(rule.outcome)
        return F.when(~F.col("dry_run"), status) if rule.status == CONNECTED else status

    return _evaluate_rules(get_ledger_status)


def ends_run() -> Column:
    """Return true for attempts that terminate their run: timeouts and HTTP errors."""
    stop_conditions = (
        rule.condition for rule in DECISION_RULES if rule.outcome in (ABORTED, TIMEOUT)
    )
    return F.expr(" OR ".join(stop_conditions))


def _evaluate_rules(
    get_value: Callable[[DecisionRule], Column | str | bool | None],
) -> Column:
    first_rule, *remaining_rules = DECISION_RULES
    decision = F.when(F.expr(first_rule.condition), get_value(first_rule))
    for rule in remaining_rules:
        decision = decision.when(F.expr(rule.condition), get_value(rule))
    return decision
