from rostersift.operators import attempts
from tests.support.frames import to_multiset, table

REMOVED = {
    "url": "a",
    "more_visible": True,
    "remove_found": True,
    "connect_after": True,
}
UNCHANGED = REMOVED | {"connect_after": None, "more_after": True}
NO_REMOVE_OPTION = {"more_visible": True, "remove_found": False}
NOT_CONNECTED = {"more_visible": False, "connect_visible": True}
DRY_RUN = {"dry_run": True}

# Attempt fields paired with the expected (connection status, success, outcome, new ledger status).
CASES = [
    (REMOVED | {"http_status": 429, "timed_out": True}, (None, None, "aborted", None)),
    (REMOVED | DRY_RUN | {"timed_out": True}, (None, None, "timeout", "failed")),
    (
        REMOVED | {"outer_error": "", "step_error": "x"},
        (None, None, "failed", "failed"),
    ),
    (REMOVED | DRY_RUN | {"step_error": "x"}, ("unknown", False, "failed", "failed")),
    (NOT_CONNECTED, ("not_connected", False, "skipped", "not_connected")),
    (NOT_CONNECTED | DRY_RUN, ("not_connected", False, "skipped", "not_connected")),
    ({}, ("unknown", False, "failed", "failed")),
    (NO_REMOVE_OPTION, ("connected", False, "failed", "failed")),
    (NO_REMOVE_OPTION | DRY_RUN, ("connected", False, "failed", None)),
    (REMOVED | DRY_RUN, ("connected", True, "success", None)),
    (REMOVED | {"more_after": True}, ("connected", True, "success", "success")),
    (REMOVED | {"connect_after": None}, ("connected", True, "success", "success")),
    (UNCHANGED, ("connected", False, "failed", "failed")),
]


def test_classification_matches_decision_table(spark):
    attempts_df = table(
        spark,
        "attempts",
        *(fields | {"run_id": n} for n, (fields, _) in enumerate(CASES))
    )
    classified_df = (
        attempts.classify_attempts(attempts_df)
        .join(attempts.get_outcomes(attempts_df), "seq")
        .orderBy("seq")
    )
    assert classified_df.select(
        "status", "success", "outcome", "new_status"
    ).collect() == [expected for _, expected in CASES]


def test_timeout_and_http_error_are_not_counted_and_only_timeout_updates_status(spark):
    errors_by_run = {1: {"timed_out": True}, 2: {"http_status": 429}}
    rows = [
        REMOVED | fields | {"run_id": run_id}
        for run_id, error in errors_by_run.items()
        for fields in ({}, error, {})
    ]
    attempts_df = table(spark, "attempts", *rows)
    runs_df = table(
        spark, "cleanup_runs", *({"run_id": run_id} for run_id in (1, 2, 3))
    )
    assert to_multiset(attempts.summarize_runs(runs_df, attempts_df)) == to_multiset(
        [
            (1, 1, 0, 0, 1, "timeout"),
            (2, 1, 0, 0, 1, "http_error"),
            (3, 0, 0, 0, 0, "completed"),
        ]
    )
    assert to_multiset(
        attempts.get_outcomes(attempts_df), "run_id", "new_status"
    ) == to_multiset([(1, "success"), (1, "failed"), (2, "success"), (2, None)])
