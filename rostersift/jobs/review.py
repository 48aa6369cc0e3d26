"""Find removal candidates in inbox data and save them as a CSV list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.jobs.ingest import get_latest_records, save_verdicts
from rostersift.jobs.reports import alongside, log
from rostersift.operators.candidates import find_removal_candidates
from rostersift.operators.exports import (
    CONTACTS,
    MESSAGES,
    filter_by_kind,
    scan_files,
    verdicts,
)
from rostersift.operators.inbox import MIN_MESSAGES
from rostersift.sources.csv_lists import CANDIDATE_LIST
from rostersift.sources.scratch import scratch_scope


def review_inboxes(
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    output_folder: str,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Save the removal candidates as CSV in ``<output_folder>/candidates`` and read them back.

    ``accounts`` identifies the inbox owners. Each account's rows are sorted by ``from_count``
    descending. A rerun overwrites the previous list.
    """
    folder = f"{output_folder}/candidates"
    candidates = find_removal_candidates(messages, contacts, accounts, min_messages)
    sort_cols = ["account_id", F.desc("from_count"), "from_name", "url"]
    log.info(
        "Candidates saved to %s", CANDIDATE_LIST.write(candidates, folder, sort_cols)
    )
    return CANDIDATE_LIST.read(messages.sparkSession, folder).select(candidates.columns)


def review_uploads(
    files: DataFrame,
    accounts: DataFrame,
    output_folder: str,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Run ``review_inboxes`` on each account's latest readable message and contact exports.

    Unreadable files are recorded in ``<output_folder>/verdicts`` and do not fail the job.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        scanned = scan_files(filter_by_kind(files, MESSAGES, CONTACTS))
        with alongside(
            spark, save_verdicts, verdicts(scanned), f"{output_folder}/verdicts"
        ):
            messages, contacts = (
                get_latest_records(scanned, kind) for kind in (MESSAGES, CONTACTS)
            )
            return review_inboxes(
                messages, contacts, accounts, output_folder, min_messages
            )
