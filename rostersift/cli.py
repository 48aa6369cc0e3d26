"""Command-line interface with one subcommand per job.

Input paths ending in ``.parquet`` are read as tables, and all others as raw CSV or HTML files.
The full result is printed as tab-separated values, or saved with ``--save``.
"""

import csv
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.functions.statuses import RECOGNIZED_STATUSES
from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.jobs import (
    cleanup,
    extraction,
    ingest,
    ledger,
    recovery,
    review,
    saved_lists,
)
from rostersift.jobs.reports import log, save_report
from rostersift.operators import crawls, exports, inbox, profile_pages
from rostersift.operators.ledger import rank_remaining_work, totals
from rostersift.plans.catalog import get_named_queries
from rostersift.plans.ledger import work_queue_job
from rostersift.session import build_session
from rostersift.sources.folders import read_saved_pages, read_uploads
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.tables import load_tables, read_table
from rostersift.sources.versions import list_superseded_versions
from rostersift.streaming.exports import ingest_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. A missing input is logged and no data is modified."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"rostersift {args.command}", dict(args.conf))
    try:
        result = args.run(spark, args)
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("Input not found: %s", error.getMessageParameters()["path"])
        return 1
    if args.save:
        log.info(
            "%d rows saved to %s", save_report(result, args.save).count(), args.save
        )
    else:
        _print_rows(result)
    return 0


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _review(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save contacts who sent repeated unanswered messages, using raw exports."""
    files = _read_upload_files(spark, args.input)
    return review.review_uploads(
        files, _build_owners(spark, args), args.output, args.min_messages
    )


def _candidates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save contacts who sent repeated unanswered messages, using ingested tables."""
    tables = load_tables(spark, args.data, "messages", "contacts")
    return review.review_inboxes(
        *tables, _build_owners(spark, args), args.output, args.min_messages
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new uploads into typed tables and quarantine invalid files."""
    store = ingest.ExportStore(spark, args.store)
    if args.checkpoint:
        ingest_folder(spark, args.input, store, args.checkpoint).awaitTermination()
    else:
        store.load(_read_upload_files(spark, args.input))
    return exports.count_load_results(store.verdicts.read())


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract and save each crawl's distinct profiles from saved search pages."""
    profiles = extraction.extract_searches(
        *_read_saved_crawls(spark, args),
        args.output,
        args.dry_run,
        args.max_pages,
        Site(args.origin),
    )
    log.info("Profiles found: %d", profiles.count())
    return crawls.format_report_lines(profiles).orderBy("crawl_id", "ordinal")


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine invalid saved search pages and save the profiles that extraction did not reach."""
    report = recovery.recover_pages(
        *_read_saved_crawls(spark, args), args.output, Site(args.origin)
    )
    return report.orderBy("crawl_id", "page_no")


def _import_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a log of status updates into the ledger."""
    status_log = read_table(spark, args.status_log, "status_log")
    merged = ledger.import_log(ledger.open_ledger(spark, args.ledger), status_log)
    return merged.groupBy("change").count()


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue new URLs from CSV lists as pending work."""
    ledger_table = ledger.open_ledger(spark, args.ledger)
    load_result = ledger.load_url_files(
        ledger_table, _read_url_lists(spark, args), f"{args.ledger}/verdicts"
    )
    return _report_load(ledger_table, load_result, args)


def _look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the ledger status of each URL in the CSV lists (read-only)."""
    scanned = exports.scan_files(
        exports.filter_by_kind(_read_url_lists(spark, args), exports.URL_LIST)
    )
    urls = exports.parse_typed_records(
        scanned, exports.URL_LIST, ("file_id", "line_no", "account_id")
    )
    statuses = ledger.look_up_statuses(ledger.open_ledger(spark, args.ledger), urls)
    return statuses.orderBy("file_id", "line_no")


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the ledger to drop superseded rows, and show totals per account."""
    ledger_table = ledger.open_ledger(spark, args.ledger)
    ledger_table.compact()
    return totals(ledger_table.read())


def _queue_reviewed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue each row of a saved candidate list, or an edited copy, under its own account."""
    ledger_table = ledger.open_ledger(spark, args.ledger)
    return _report_load(
        ledger_table, ledger.queue_reviewed(ledger_table, args.list, args.account), args
    )


def _queue_extracted(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue each row of a saved profile list, or an edited copy, under its crawl's account."""
    requests = read_table(spark, args.crawls, "crawls")
    ledger_table = ledger.open_ledger(spark, args.ledger)
    load_result = ledger.queue_saved_profiles(
        ledger_table, args.list, requests, args.account
    )
    return _report_load(ledger_table, load_result, args)


def _queue_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract and save each crawl's profile list, and queue the latest list per search."""
    tables = load_tables(spark, args.data, "captures", "crawls")
    ledger_table = ledger.open_ledger(spark, args.ledger)
    return saved_lists.queue_current_lists(ledger_table, *tables, args.output)


def _work_queue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue URLs from inboxes, crawls and lists, apply attempt results, and list remaining work."""
    # Load every table up front so that a missing one fails before the ledger is modified.
    sources = [
        "messages",
        "contacts",
        "accounts",
        "page_results",
        "crawls",
        "url_lists",
    ]
    load_tables(spark, args.data, *sources, "attempts")
    return work_queue_job(spark, args.data, args.ledger).orderBy(
        "account_id", "ordinal"
    )


def _remaining(spark: SparkSession, args: Namespace) -> DataFrame:
    """List all remaining work, oldest first."""
    ledger_df = ledger.open_ledger(spark, args.ledger).read()
    return rank_remaining_work(ledger_df).orderBy("account_id", "ordinal")


def _batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select the batch of URLs to visit in each account's next run."""
    ledger_df = ledger.open_ledger(spark, args.ledger).read()
    if args.runs:
        runs = read_table(spark, args.runs, "cleanup_runs")
    else:
        runs = cleanup.build_run_requests(ledger_df, args.dry_run, args.profiles)
    return cleanup.plan_batches(ledger_df, runs).batches.orderBy(
        "account_id", "ordinal"
    )


def _cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record attempt results in the ledger and report the totals."""
    attempts = read_table(spark, args.attempts, "attempts")
    ledger_table = ledger.open_ledger(spark, args.ledger)
    return cleanup.run_cleanup(
        ledger_table, attempts, args.reports or f"{args.ledger}/reports"
    ).accounts


def _cleanup_by_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record attempt results and report the ledger state before and after each run."""
    attempts = read_table(spark, args.attempts, "attempts")
    return cleanup.report_runs(ledger.open_ledger(spark, args.ledger), attempts)


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify each removal against saved profile visits, without using the ledger."""
    return profile_pages.check_visits(
        read_table(spark, args.visits, "profile_pages"), args.url
    )


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show ledger totals per account, or the rows for one URL."""
    ledger_df = ledger.open_ledger(spark, args.ledger).read()
    return (
        totals(ledger_df)
        if args.url is None
        else ledger_df.filter(F.col("url") == args.url)
    )


def _set_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Manually set the status of one URL, for example to keep a contact queued for removal."""
    update = spark.createDataFrame(
        [(args.account, args.url, args.status, args.message)],
        "account_id bigint, url string, status string, message string",
    )
    return ledger.set_statuses(ledger.open_ledger(spark, args.ledger), update)


def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the superseded versions of an output, which a retention policy may expire."""
    paths = list_superseded_versions(spark, args.folder)
    return spark.createDataFrame([(path,) for path in paths], "path string")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries on a folder of tables."""
    return get_named_queries()[args.name](spark, args.data)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since its last run."""
    return get_named_queries()[args.name](spark, args.data, args.store)


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_table(spark, path, "export_files")
        if _is_table(path)
        else read_uploads(spark, path)
    )


def _read_saved_crawls(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    if _is_table(args.input):
        captures = read_table(spark, args.input, "captures")
    else:
        captures = read_saved_pages(spark, args.input)
    requests = (
        read_table(spark, args.crawls, "crawls")
        if args.crawls
        else crawls.infer_crawls(captures)
    )
    return captures, requests


def _read_url_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.account is None:
        return _read_upload_files(spark, args.input)
    return read_uploads(spark, args.input, args.account, exports.URL_LIST.name)


def _report_load(
    ledger_table: StoredTable, load_result: ledger.FileLoadResult, args: Namespace
) -> DataFrame:
    if args.receipts:
        ledger.save_receipts(ledger_table, load_result, args.receipts)
    return load_result.per_account


def _build_owners(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.accounts:
        return read_table(spark, args.accounts, "accounts")
    return inbox.create_accounts(
        spark, {int(account): name for account, name in args.owner}
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rostersift", description=__doc__)
    add_command = partial(
        _add_command, parser.add_subparsers(dest="command", required=True)
    )
    _add_input_commands(add_command)
    _add_ledger_commands(add_command)
    query_names = sorted(get_named_queries())
    stream_names = [name for name in query_names if name.startswith("stream_")]
    add_command("query", _query, "--data").add_argument("name", choices=query_names)
    add_command("follow", _run_stream, "--data", "--store").add_argument(
        "name", choices=stream_names
    )
    add_command("superseded", _superseded, "--folder")
    return parser


def _add_command(commands, name: str, run: Callable, *paths: str) -> ArgumentParser:
    sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    sub.set_defaults(run=run)
    for path in paths:
        sub.add_argument(path, required=True, metavar="PATH")
    sub.add_argument(
        "--save", metavar="PATH", help="store the result as Parquet, not print it"
    )
    sub.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="Spark KEY=VALUE",
    )
    return sub


def _add_input_commands(add_command: Callable[..., ArgumentParser]) -> None:
    for sub in (
        add_command("review", _review, "--input", "--output"),
        add_command("candidates", _candidates, "--data", "--output"),
    ):
        owner_group = sub.add_mutually_exclusive_group(required=True)
        owner_group.add_argument(
            "--owner", type=_parse_key_value, action="append", metavar="ACCOUNT=NAME"
        )
        owner_group.add_argument(
            "--accounts", metavar="PATH", help="table of owner names"
        )
        sub.add_argument(
            "--min-messages", type=_positive_int, default=inbox.MIN_MESSAGES
        )

    sub = add_command("ingest", _ingest, "--input", "--store")
    sub.add_argument(
        "--checkpoint", metavar="PATH", help="stream a folder: open only new files"
    )

    extract_parser = add_command("extract", _extract, "--input", "--output")
    extract_parser.add_argument(
        "--dry-run", action="store_true", help="list the profiles, save nothing"
    )
    extract_parser.add_argument(
        "--max-pages", type=int, help="page cap for every crawl"
    )
    for sub in (
        extract_parser,
        add_command("recover", _recover, "--input", "--output"),
    ):
        sub.add_argument("--crawls", metavar="PATH", help="table of crawl requests")
        sub.add_argument(
            "--origin", default=DEFAULT_SITE.origin, help="put before relative links"
        )

    add_command("check", _check, "--visits").add_argument(
        "--url", help="only this profile"
    )


def _add_ledger_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("import-log", _import_log, "--status-log", "--ledger")
    add_command("compact", _compact, "--ledger")

    load_parser = add_command("load", _load, "--input", "--ledger")
    for sub in (load_parser, add_command("look-up", _look_up, "--input", "--ledger")):
        sub.add_argument(
            "--account", type=int, help="take any CSV under --input as this account's"
        )

    reviewed_parser = add_command(
        "queue-reviewed", _queue_reviewed, "--list", "--ledger"
    )
    extracted_parser = add_command(
        "queue-extracted", _queue_extracted, "--list", "--crawls", "--ledger"
    )
    for sub in (reviewed_parser, extracted_parser):
        sub.add_argument(
            "--account", type=int, help="for the records that name no account"
        )
    for sub in (load_parser, reviewed_parser, extracted_parser):
        sub.add_argument(
            "--receipts", metavar="PATH", help="store what became of every record"
        )

    add_command("queue-searches", _queue_searches, "--data", "--output", "--ledger")
    add_command("work-queue", _work_queue, "--data", "--ledger")
    add_command("remaining", _remaining, "--ledger")

    sub = add_command("batch", _batch, "--ledger")
    sub.add_argument(
        "--runs", metavar="PATH", help="table of requests, in place of the next two"
    )
    sub.add_argument(
        "--dry-run", action="store_true", help="at most five URLs per account"
    )
    sub.add_argument(
        "--profiles", type=_positive_int, help="at most this many URLs per account"
    )

    sub = add_command("cleanup", _cleanup, "--ledger", "--attempts")
    sub.add_argument(
        "--reports", metavar="PATH", help="default: reports in the ledger's folder"
    )

    add_command("cleanup-by-run", _cleanup_by_run, "--ledger", "--attempts")
    add_command("status", _status, "--ledger").add_argument(
        "--url", help="only this profile"
    )

    sub = add_command("set-status", _set_status, "--ledger")
    sub.add_argument("--account", type=int, required=True)
    sub.add_argument("--url", required=True)
    sub.add_argument("--status", choices=RECOGNIZED_STATUSES, required=True)
    sub.add_argument("--message")
