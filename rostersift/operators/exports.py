"""Uploaded CSV files: check them, preview them and turn them into typed records.

``files`` has the shape of the ``export_files`` table, with one whole file per row. A large file
from a folder has a row for each ``piece``. A file that fails its check gives no records and never
affects another.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions import csv_text
from rostersift.operators.csv_pieces import piece_bytes, scan_pieces
from rostersift.operators.keyed import broadcast_if_small
from rostersift.operators.spreading import ensure_min_partitions
from rostersift.schemas import UPLOAD_KEY
from rostersift.sources.scratch import materialize

OK = "ok"
PREVIEW_RECORDS = 5
RECORDS_PER_PART = 10_000
VERDICT_SCHEMA = """
    file_id bigint, account_id bigint, kind string, uploaded_at timestamp_ntz, verdict string,
    columns_found array<string>, records bigint, refused_content string, fingerprint string"""


@dataclass(frozen=True)
class Field:
    """A column of an export: its heading in the file, and its name and type in the table."""

    heading: str
    name: str
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class ExportKind:
    """The layout of one kind of upload."""

    name: str
    fields: tuple[Field, ...]
    preamble_lines: int = 0

    @property
    def schema(self) -> str:
        """The schema of its typed records."""
        own = ", ".join(f"{field.name} {field.data_type}" for field in self.fields)
        return f"file_id bigint, account_id bigint, {own}"

    def with_field(self, field: Field) -> "ExportKind":
        """The same kind, of which one more column is read."""
        return replace(self, fields=(*self.fields, field))

    @property
    def required_headings(self) -> list[str]:
        """The headings without which a file is refused."""
        return [field.heading for field in self.fields if field.required]


# The headings are those of the site's data exports.
MESSAGES = ExportKind(
    "messages",
    (
        Field("CONVERSATION ID", "conversation_id", required=True),
        Field("FROM", "sender", required=True),
        Field("SENDER PROFILE URL", "sender_url"),
        Field("TO", "recipients"),
        Field("DATE", "sent_at", "timestamp_ntz"),
        Field("SUBJECT", "subject"),
        Field("CONTENT", "content"),
        Field("FOLDER", "folder"),
    ),
)
CONTACTS = ExportKind(
    "contacts",
    (
        Field("First Name", "first_name", required=True),
        Field("Last Name", "last_name", required=True),
        Field("URL", "url", required=True),
        Field("Company", "company"),
        Field("Position", "job_title"),
        Field("Connected On", "connected_on", "date"),
    ),
    preamble_lines=3,
)
URL_LIST = ExportKind("url_list", (Field("URL", "url", required=True),))
KINDS = (MESSAGES, CONTACTS, URL_LIST)

_CONVERSIONS = {
    "timestamp_ntz": csv_text.export_time,
    "date": csv_text.export_date,
    "bigint": lambda text: text.try_cast("bigint"),
}


def validate_files(files: DataFrame) -> DataFrame:
    """Each file's ``verdict``, with the ``columns_found`` and its number of ``records``.

    The verdict is ``no_account`` (it lay outside any account's folder), ``empty``, ``malformed``
    (it ends inside quotes, or a record is wider than the header), ``missing_column`` or ``ok``. A
    file of an unknown kind is checked as a URL list. A refused file keeps its text in
    ``refused_content``, so that it can be set aside and repaired, unless it had to be split.
    """
    return verdicts(scan_files(files))


def scan_files(files: DataFrame) -> DataFrame:
    """Find the records of each file, for both its ``verdicts`` and its ``typed_records``.

    The result lies in scratch tables, and has one row for each ``part`` of a file's ``lines`` of
    CSV. A small file is gone through once, by one task. A large one is cut into pieces if it did
    not come in pieces, and those are scanned side by side.
    """
    files = with_fingerprint(files)
    if "piece" not in files.columns:
        files = files.withColumns(
            {"path": F.lit(""), "piece": F.lit(None).cast("bigint")}
        )
    stored = materialize(
        _scan_or_split(files.filter(F.isnull("piece"))), "scanned-files"
    )
    scanned = stored.filter(~F.col("is_cut")).drop("is_cut", "path")
    cut = stored.filter("is_cut").withColumns(
        {"piece": F.col("part"), "content": F.get("lines", 0)}
    )
    cut, given = map(_as_pieces, (cut, files.filter(F.isnotnull("piece"))))
    if cut.union(given).isEmpty():
        return scanned
    pieces = materialize(cut.hint("rebalance"), "cut-files").union(given)
    return scanned.unionByName(_scan_split_files(pieces), allowMissingColumns=True)


def verdicts(scanned: DataFrame) -> DataFrame:
    """What ``validate`` gives, from a ``scan``."""
    return scanned.filter(F.col("part") == 0).drop("part", "lines", "records_before")


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add what a file is recognized by. Files from a folder have that; in a table it is the id."""
    if "fingerprint" in files.columns:
        return files
    return files.withColumn("fingerprint", F.col("file_id").cast("string"))


def refused(verdicts: DataFrame) -> DataFrame:
    """The files that cannot be loaded."""
    return verdicts.filter(F.col("verdict") != OK)


def get_latest_readable_files(verdicts: DataFrame, kind: ExportKind) -> DataFrame:
    """Each account's highest ``file_id`` among its readable files of one kind."""
    readable = verdicts.filter((F.col("verdict") == OK) & (F.col("kind") == kind.name))
    return readable.groupBy("account_id").agg(F.max("file_id").alias("file_id"))


def count_load_results(verdicts: DataFrame) -> DataFrame:
    """Per account and kind, how many files were loaded and refused."""
    is_ok = F.col("verdict") == OK
    return verdicts.groupBy("account_id", "kind").agg(
        F.count_if(is_ok).alias("files_loaded"),
        F.count_if(~is_ok).alias("files_refused"),
        F.zeroifnull(F.sum("records")).alias("records_loaded"),
        F.max(F.when(is_ok, F.col("file_id"))).alias("latest_file_id"),
    )


def filter_by_kind(files: DataFrame, *kinds: ExportKind) -> DataFrame:
    """The files of the given kinds."""
    return files.filter(F.col("kind").isin([kind.name for kind in kinds]))


def preview_records(files: DataFrame, count: int = PREVIEW_RECORDS) -> DataFrame:
    """The first records of each readable file, as they are: nothing trimmed, typed or nulled."""
    lines = _number_lines(scan_files(files).filter(F.col("records_before") < count))
    fields = csv_text.parse_record_fields(F.col("line")).alias("fields")
    line_no = F.col("line_no")
    return lines.filter(line_no <= count).select(
        "file_id", line_no.cast("int").alias("record_no"), fields
    )


def records(
    files: DataFrame,
    kind: ExportKind,
    null_markers: tuple[str, ...] = csv_text.NULL_MARKERS,
) -> DataFrame:
    """The ``typed_records`` of files whose verdicts are of no interest."""
    return parse_typed_records(
        scan_files(filter_by_kind(files, kind)), kind, null_markers=null_markers
    )


def parse_typed_records(
    scanned: DataFrame,
    kind: ExportKind,
    file_columns: tuple[str, ...] = tuple(UPLOAD_KEY),
    null_markers: tuple[str, ...] = csv_text.NULL_MARKERS,
) -> DataFrame:
    """The records of the readable files of one kind, with ``file_columns``, such as ``line_no``.

    Columns are found by heading, in any order. A value is null if its column is absent, its record
    is short, or it is empty or one of the ``null_markers``; pass none to keep the surname ``NA``.

    The later parts of a file that one task scanned are spread, so that tasks share splitting,
    typing and writing them. Short files and the pieces of split ones are not shuffled.
    """
    parts = filter_by_kind(scanned, kind)
    is_later = F.zeroifnull("part") > 0
    places = [
        F.array_position("columns_found", field.heading) - 1 for field in kind.fields
    ]
    spread = parts.filter(~is_later).union(
        parts.filter(F.col("part") > 0).hint("rebalance")
    )
    lines = _number_lines(
        spread.withColumn("places", F.array(*places).cast("array<int>"))
    )
    # Cleaning all fields in one array keeps the generated code small enough for the JIT compiler.
    values = F.transform(
        csv_text.parse_record_fields(F.col("line")),
        lambda text: F.when(~text.isin("", *null_markers), text),
    )
    columns = [
        _cast_field(F.get("values", F.get("places", index)), field)
        for index, field in enumerate(kind.fields)
    ]
    return lines.withColumn("values", values).select(*file_columns, *columns)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per named table, account and column: its type, and how many rows there are and hold it."""

    def profile(table_name: str, table: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type.removesuffix("_ntz")).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(name).alias("non_null"),
            )
            for name, data_type in table.drop("account_id").dtypes
        ]
        counts = table.groupBy("account_id").agg(F.array(*columns).alias("columns"))
        return counts.select(
            F.lit(table_name).alias("table_name"), "account_id", F.inline("columns")
        )

    return reduce(
        DataFrame.union, (profile(name, table) for name, table in tables.items())
    )


def _scan_or_split(files: DataFrame) -> DataFrame:
    """The parts of whole files. Those of a large one, which ``is_cut``, are its raw pieces."""
    content = F.col("content")
    size = piece_bytes(files.sparkSession)
    is_cut = (F.octet_length(content) > size).eqNullSafe(True)
    header_line = _by_kind(
        lambda kind: csv_text.first_record(content, kind.preamble_lines)
    )
    found = {
        "is_malformed": content.isNotNull() & ~csv_text.is_scan_complete(F.col("scan")),
        "is_empty": content.isNull() | (F.size("lines") == 0),
        "records": F.size("lines") - 1,
    }
    checked = (
        ensure_min_partitions(files)
        .withColumns({"is_cut": is_cut, "large": F.when(is_cut, content)})
        .withColumn("content", F.when(~F.col("is_cut"), content))
        .withColumn("header_line", header_line)
        .withColumn("header", csv_text.parse_record_fields(F.col("header_line")))
        .withColumn(
            "scan", csv_text.scan_records(content, _preamble_lines(), F.size("header"))
        )
        .withColumn("lines", F.array_remove("scan", ""))
        .withColumns(found)
        .withColumn("verdict", _verdict())
    )

    # A filter on the verdict would be pushed below the scan, which would then run twice.
    is_ok = F.col("verdict") == OK
    last_part = F.when(is_ok, (F.col("records") - 1) / RECORDS_PER_PART).cast("int")
    parts = F.transform(
        F.sequence(F.lit(0), F.zeroifnull(last_part)),
        lambda part: F.when(
            is_ok, F.slice("lines", part * RECORDS_PER_PART + 2, RECORDS_PER_PART)
        ),
    )
    pieces = F.transform(
        csv_text.split_into_chunks(F.col("large"), size), lambda text: F.array(text)
    )
    return (
        checked.select(
            *_verdict_columns(), "path", "is_cut", F.nvl(pieces, parts).alias("parts")
        )
        .select("*", F.posexplode_outer("parts").alias("part", "lines"))
        .withColumn("records_before", F.col("part").cast("bigint") * RECORDS_PER_PART)
        .drop("parts")
    )


def _as_pieces(rows: DataFrame) -> DataFrame:
    file = F.struct(*UPLOAD_KEY, "kind", "uploaded_at", "fingerprint", "path").alias(
        "file"
    )
    return rows.select(
        file, _preamble_lines().alias("preamble_lines"), "piece", "content"
    )


def _scan_split_files(pieces: DataFrame) -> DataFrame:
    """Part 0 of a split file is only its verdict. The parts with its lines need no number."""
    found = scan_pieces(pieces)
    known = {"is_empty": F.isnull("header"), "content": F.lit(None).cast("string")}
    checked = (
        found.files.select("*", "file.*")
        .withColumns(known)
        .withColumn("verdict", _verdict())
    )
    readable = broadcast_if_small(checked.filter(F.col("verdict") == OK).select("file"))
    parts = found.parts.join(readable, "file", "left_semi").select(
        "file.*", F.col("header").alias("columns_found"), "records_before", "lines"
    )
    first_parts = checked.select(*_verdict_columns(), F.lit(0).alias("part"))
    return first_parts.unionByName(parts, allowMissingColumns=True)


def _verdict() -> Column:
    missing = F.array_except(
        _by_kind(lambda kind: F.lit(kind.required_headings)), "header"
    )
    return (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("is_malformed"), "malformed")
        .when(F.col("is_empty"), "empty")
        .when(F.size(missing) > 0, "missing_column")
        .otherwise(OK)
    )


def _verdict_columns() -> list[Column | str]:
    verdict = F.col("verdict")
    return [
        *UPLOAD_KEY,
        "kind",
        "uploaded_at",
        "verdict",
        F.when(verdict.isin(OK, "missing_column"), F.col("header")).alias(
            "columns_found"
        ),
        F.when(verdict == OK, F.col("records")).cast("bigint").alias("records"),
        F.when(verdict != OK, F.col("content")).alias("refused_content"),
        "fingerprint",
    ]


def _number_lines(parts: DataFrame) -> DataFrame:
    lines = parts.select("*", F.posexplode("lines").alias("index", "line"))
    return lines.withColumn("line_no", F.col("records_before") + F.col("index") + 1)


def _preamble_lines() -> Column:
    return _by_kind(lambda kind: kind.preamble_lines)


def _cast_field(text: Column, field: Field) -> Column:
    convert = _CONVERSIONS.get(field.data_type)
    return (convert(text) if convert else text).alias(field.name)


def _by_kind(value: Callable[[ExportKind], Column | int]) -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == MESSAGES.name, value(MESSAGES))
        .when(kind == CONTACTS.name, value(CONTACTS))
        .otherwise(value(URL_LIST))
    )
