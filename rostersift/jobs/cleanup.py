"""Jobs that plan cleanup runs and apply recorded attempts to the ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.decisions import COUNTED_OUTCOMES
from rostersift.jobs.ledger import load_url_lists, queue_candidates, queue_crawled
from rostersift.jobs.reports import alongside, log, log_totals, save_report
from rostersift.operators.attempts import (
    STOP_SCHEMA,
    get_ledger_writes,
    compute_run_counters,
    get_run_steps,
    find_run_stops,
    filter_until_run_end,
)
from rostersift.operators.keyed import first_per_key, skew_join
from rostersift.operators.ledger import (
    TOTALLED_STATUSES,
    get_applied_writes,
    get_latest_requests,
    rank_remaining_work,
    get_updated_rows,
    totals,
    build_work_batches,
)
from rostersift.operators.run_reports import (
    RUN_ACCOUNT_KEY,
    RUN_REPORT_SCHEMA,
    build_run_report_upserts,
)
from rostersift.schemas import ACCOUNT_KEY
from rostersift.sources.scratch import scratch_scope
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.tables import load_tables


@dataclass(frozen=True)
class CleanupReport:
    """Per-run counters and per-account ledger totals, including outstanding work."""

    runs: DataFrame
    accounts: DataFrame


@dataclass(frozen=True)
class WorkPlan:
    """The URL batches for each run to visit, and the rejected run requests."""

    batches: DataFrame
    invalid_requests: DataFrame


def build_run_requests(
    ledger_rows: DataFrame, dry_run: bool = False, num_profiles: int | None = None
) -> DataFrame:
    """Build one run request with ``run_id`` 0 for each account in the ledger."""
    request_columns = {
        "run_id": F.lit(0).cast("bigint"),
        "dry_run": F.lit(dry_run),
        "num_profiles": F.lit(num_profiles).cast("int"),
    }
    return ledger_rows.select(ACCOUNT_KEY).distinct().withColumns(request_columns)


def plan_batches(ledger_rows: DataFrame, runs: DataFrame) -> WorkPlan:
    """Plan a batch for each account's latest request. Invalid requests do not block the others."""
    requests = get_latest_requests(runs)
    invalid_requests = requests.filter(~F.col("valid")).select(runs.columns)
    if count := invalid_requests.count():
        log.warning(
            "%d run requests are invalid: they ask for fewer than 1 profile", count
        )
    return WorkPlan(build_work_batches(ledger_rows, requests), invalid_requests)


def apply_attempts(ledger: StoredTable, attempts: DataFrame) -> DataFrame:
    """Apply attempt results to outstanding ledger rows and return the updated rows.

    Rows are written in a single commit and each tracks the last attempt applied to it, so writes
    are applied exactly once across restarts. Each run's stop position is also stored in the ledger
    folder, so attempts may arrive in ``seq`` order over any number of calls.
    """
    return _apply_to_ledger(ledger, attempts, _record_stops(ledger, attempts))


def report_runs(ledger: StoredTable, attempts: DataFrame) -> DataFrame:
    """Apply attempts as in ``apply_attempts``, recording the ledger state before and after each run.

    Returns the cumulative report across all calls. For each run and account, it has the initial
    outstanding work, the run's ``writes``, and the account's totals after the run's last attempt.
    """
    folder = f"{ledger.folder}/run_reports"
    reports = StoredTable(ledger.spark, folder, RUN_REPORT_SCHEMA, RUN_ACCOUNT_KEY)
    eligible_attempts = filter_until_run_end(attempts, _record_stops(ledger, attempts))
    with scratch_scope(ledger.spark):
        ledger_rows = ledger.near(attempts, ACCOUNT_KEY)
        applied_writes = get_applied_writes(
            ledger_rows, get_ledger_writes(eligible_attempts)
        )
        # Write the report first, because it can only be computed from the pre-update ledger.
        reports.add(
            build_run_report_upserts(
                eligible_attempts,
                applied_writes,
                totals(ledger_rows),
                reports.near(attempts, ["run_id"]),
            )
        )
        ledger.add(get_updated_rows(applied_writes))
    return reports.read().drop("last_seq")


def run_cleanup(
    ledger: StoredTable, attempts: DataFrame, report_folder: str
) -> CleanupReport:
    """Apply attempts and save the ``runs`` and ``accounts`` reports in ``report_folder``."""
    stops = _record_stops(ledger, attempts)
    with alongside(
        ledger.spark, _report_counters, attempts, stops, report_folder
    ) as runs_future:
        _apply_to_ledger(ledger, attempts, stops)
        account_totals = _report_totals(ledger, report_folder)
    return CleanupReport(runs_future.result(), account_totals)


def run_cycle(
    ledger: StoredTable, url_lists: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Load the URL lists, apply the attempts and return each account's final totals.

    Each stage is a single idempotent commit, so an interrupted cycle can be rerun. ``enqueued`` is
    computed from the ledger, so it is also stable across reruns.
    """
    load_url_lists(ledger, url_lists)
    apply_attempts(ledger, attempts)
    loads = url_lists.select(
        "account_id", F.col("load_id").alias("source_id"), F.lit(True).alias("enqueued")
    )
    ledger_rows = skew_join(
        ledger.read(), loads.distinct(), [*ACCOUNT_KEY, "source_id"], "left"
    )
    return totals(ledger_rows, F.count("enqueued").alias("enqueued"))


def run_work_queue(ledger: StoredTable, data_dir: str) -> DataFrame:
    """Enqueue URLs from the inboxes, crawls and lists in ``data_dir``, then apply its attempts.

    Returns the output of ``rank_remaining_work`` and saves per-account totals in the ledger folder.
    As in ``run_cycle``, each stage is a single commit, so an interrupted job can be rerun.
    """

    def read_tables(*names: str) -> list[DataFrame]:
        return load_tables(ledger.spark, data_dir, *names)

    with scratch_scope(ledger.spark):
        queue_candidates(ledger, *read_tables("messages", "contacts", "accounts"))
        queue_crawled(ledger, *read_tables("page_results", "crawls"))
        load_url_lists(ledger, *read_tables("url_lists"))
    apply_attempts(ledger, *read_tables("attempts"))
    _report_totals(ledger, f"{ledger.folder}/reports")
    return rank_remaining_work(ledger.read())


def _report_counters(
    attempts: DataFrame, stops: DataFrame, report_folder: str
) -> DataFrame:
    counters = save_report(
        compute_run_counters(get_run_steps(attempts), stops), f"{report_folder}/runs"
    )
    log_totals("Attempts", counters, COUNTED_OUTCOMES)
    return counters


def _report_totals(ledger: StoredTable, report_folder: str) -> DataFrame:
    account_totals = save_report(totals(ledger.read()), f"{report_folder}/accounts")
    log_totals("Ledger", account_totals, [*TOTALLED_STATUSES, "outstanding"])
    return account_totals


def _record_stops(ledger: StoredTable, attempts: DataFrame) -> DataFrame:
    """Store and return the stop positions of the attempts' runs, including those from earlier calls."""
    stops_table = StoredTable(
        ledger.spark, f"{ledger.folder}/run_stops", STOP_SCHEMA, ["run_id"]
    )
    if not stops_table.exists():
        return stops_table.add(find_run_stops(attempts))
    existing = stops_table.matching(attempts)
    stops = first_per_key(
        existing.unionByName(find_run_stops(attempts)), ["run_id"], "stop_seq"
    )
    stops_table.add(stops.subtract(existing))
    return stops_table.near(attempts)


def _apply_to_ledger(
    ledger: StoredTable, attempts: DataFrame, stops: DataFrame
) -> DataFrame:
    writes = get_ledger_writes(filter_until_run_end(attempts, stops))
    with scratch_scope(ledger.spark):
        return ledger.add(
            get_updated_rows(get_applied_writes(ledger.near(attempts), writes))
        )
