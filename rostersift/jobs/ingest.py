"""Jobs that ingest uploaded CSV files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.reports import log, save_report
from rostersift.operators import exports
from rostersift.operators.contacts import diff_contacts
from rostersift.operators.exports import CONTACTS, KINDS, ExportKind
from rostersift.operators.keyed import broadcast_if_small, skew_join
from rostersift.schemas import ACCOUNT_KEY, UPLOAD_KEY
from rostersift.sources import filesystem
from rostersift.sources.scratch import materialize, scratch_scope
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.versions import get_current_version

# Log only a sample of rejected files; the stored verdicts list all of them.
MAX_LOGGED_REJECTIONS = 3

_FILE_KEY = ["fingerprint"]
# Marker file in a typed table's latest version, indicating that all its source files are tracked.
_SETTLED = "_SETTLED"


class ExportStore:
    """A folder with one typed table per export kind and a validation verdict per processed file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.verdicts = StoredTable(
            spark, f"{folder}/verdicts", exports.VERDICT_SCHEMA, _FILE_KEY
        )
        self.tables = {
            kind: StoredTable(
                spark, f"{folder}/{kind.name}", f"{kind.schema}, fingerprint string"
            )
            for kind in KINDS
        }
        self._half_loaded = StoredTable(
            spark, f"{folder}/half-loaded", "fingerprint string", _FILE_KEY
        )

    def load(self, files: DataFrame, kinds: Sequence[ExportKind] | None = None) -> None:
        """Append records from new files, optionally restricted to the given ``kinds``.

        Files are identified by fingerprint. Verdicts are written last and mark a file as processed.
        Records written by an interrupted load are not appended again. Only the first load after an
        interruption scans the typed tables, so their size does not slow down other loads.
        """
        if kinds is not None:
            files = exports.filter_by_kind(files, *kinds)
        spark = self.verdicts.spark
        tables = {kind: self.tables[kind] for kind in kinds or KINDS}
        with scratch_scope(spark):
            scanned = exports.scan_files(
                _filter_new_files(exports.with_fingerprint(files), self.verdicts)
            )
            for table in filter(_is_unsettled, tables.values()):
                loaded_keys = table.read().select(_FILE_KEY).distinct()
                self._half_loaded.add(
                    loaded_keys.join(self.verdicts.read(), _FILE_KEY, "left_anti")
                )
            pending_files = _filter_new_files(scanned, self._half_loaded)
            for kind, table in tables.items():
                table.add(
                    exports.parse_typed_records(
                        pending_files, kind, (*UPLOAD_KEY, *_FILE_KEY)
                    )
                )
            _log_rejected_files(
                self.verdicts.add(exports.verdicts(scanned)), self.verdicts.folder
            )
        for table in filter(_is_unsettled, tables.values()):
            filesystem.touch(spark, _settled_marker(table))

    def records(self, kind: ExportKind) -> DataFrame:
        """Return the typed records from all loaded files of the given kind."""
        return self.tables[kind].read().drop(*_FILE_KEY)

    def refused(self) -> DataFrame:
        """Return the rejected files with their verdict, columns and text."""
        return exports.refused(self.verdicts.read())


def save_verdicts(verdicts: DataFrame, folder: str) -> DataFrame:
    """Save the verdicts in ``folder``, including the text of rejected files, and return them."""
    verdicts = save_report(verdicts, folder)
    _log_rejected_files(verdicts, folder)
    return verdicts


def get_latest_records(scanned: DataFrame, kind: ExportKind) -> DataFrame:
    """Parse records from only the latest readable file of the given kind for each account."""
    latest_files = exports.get_latest_readable_files(exports.verdicts(scanned), kind)
    return exports.parse_typed_records(
        skew_join(scanned, latest_files, UPLOAD_KEY, "left_semi"), kind
    )


def open_contacts(spark: SparkSession, folder: str) -> StoredTable:
    """Open the contacts table that ``refresh_contacts`` maintains in its output folder."""
    return StoredTable(spark, f"{folder}/contacts", CONTACTS.schema)


def refresh_contacts(
    files: DataFrame, contacts: DataFrame, output_folder: str
) -> DataFrame:
    """Store ``contacts`` with each account's rows replaced by its latest readable export.

    Accounts without one keep their rows. Returns a diff of added, removed and kept contacts.
    """
    with scratch_scope(files.sparkSession):
        scanned = exports.scan_files(exports.filter_by_kind(files, CONTACTS))
        verdicts = save_verdicts(exports.verdicts(scanned), f"{output_folder}/verdicts")
        latest_files = exports.get_latest_readable_files(verdicts, CONTACTS)
        unchanged = skew_join(contacts, latest_files, ACCOUNT_KEY, "left_anti")
        refreshed = open_contacts(files.sparkSession, output_folder).replace(
            get_latest_records(scanned, CONTACTS).unionByName(
                unchanged, allowMissingColumns=True
            )
        )
    return diff_contacts(
        contacts,
        skew_join(refreshed, latest_files, UPLOAD_KEY, "left_semi"),
        latest_files,
    )


def _settled_marker(table: StoredTable) -> str:
    return f"{get_current_version(table.spark, table.folder)}/{_SETTLED}"


def _is_unsettled(table: StoredTable) -> bool:
    return table.exists() and not filesystem.exists(table.spark, _settled_marker(table))


def _filter_new_files(files: DataFrame, table: StoredTable) -> DataFrame:
    """Return files not in the table. Text is shuffled only if too many keys match to broadcast."""
    if not table.exists():
        return files
    incoming_keys = materialize(files.select(_FILE_KEY), "offered-files")
    existing_keys = materialize(
        table.matching(incoming_keys).select(_FILE_KEY), "known-files"
    )
    return files.join(broadcast_if_small(existing_keys), _FILE_KEY, "left_anti")


def _log_rejected_files(verdicts: DataFrame, folder: str) -> None:
    rejected_files = exports.refused(verdicts).select(
        "file_id", "verdict", "columns_found"
    )
    if sample_rows := rejected_files.take(MAX_LOGGED_REJECTIONS):
        summary = "; ".join(
            "file {}: {}, columns found: {}".format(*row) for row in sample_rows
        )
        log.warning("Refused files are set aside in %s, among them %s", folder, summary)
