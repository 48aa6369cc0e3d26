"""Read folders of raw files into the schemas of the ``export_files`` and ``captures`` tables.

Paths are treated literally, never as globs. Inside a folder, names that start with a dot or an
underscore are hidden, as elsewhere in Spark.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rostersift.operators.csv_pieces import piece_bytes
from rostersift.operators.keyed import broadcast_if_small
from rostersift.sources import filesystem
from rostersift.sources.byte_ranges import read_in_chunks
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.versions import VERSION_PATH_PATTERN, list_live_versions

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_UPLOAD_PATH_PATTERN = r"(?:/([^/]+)/([^/]+))?/([^/]+)$"
_PAGE_PATH_PATTERN = r"(?i)/(\d{1,18})/(\d{1,9})\.html$"
# File names that Spark's readers skip or fail on, even when given the explicit path.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[._]|:|\._COPYING_$")


def read_uploads(
    spark: SparkSession,
    path: str,
    account_id: int | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Read the files ``<path>/<account_id>/<kind>/<name>.csv`` (case-insensitive extension).

    If ``account_id`` and ``kind`` are given, ``path`` may be any folder of CSV files, or a single
    file with any name. For a job's output folder, only the current version is read. Raises
    ``FileNotFoundError`` if no file is found. A small file yields one row with a null ``piece``;
    a large file yields one row per chunk.

    A numeric file name is used as the ``file_id``. Other files get an ID that increases with
    modification time, so an account's latest upload has the highest ID. The ``fingerprint`` is
    derived from account, kind, name and content, and is stable across copies.
    """
    name = path.rpartition("/")[2]
    if _is_directory(spark, path) or not _UNREADABLE_NAME_PATTERN.search(name):
        return _to_uploads(
            _read_contents(_read_current_files(spark, path)), account_id, kind
        )
    filesystem.copy_file(spark, path, temp_path := new_scratch_path(spark, "upload"))
    files = _read_contents(_read_current_files(spark, temp_path))
    files = files.withColumn("path", F.lit(filesystem.get_absolute_path(spark, path)))
    return _to_uploads(files, account_id, kind)


def assign_file_ids_by_path(uploads: DataFrame) -> DataFrame:
    """Assign sequential ``file_id`` values by path, the order of a saved list's part files."""
    file_ids = _create_paths_df(uploads.sparkSession, sorted(_collect_paths(uploads)))
    return uploads.drop("file_id").join(broadcast_if_small(file_ids), "path")


def stream_upload_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in a folder with the ``read_uploads`` layout."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_files(spark, reader, folder, "csv").select("path")


def read_upload_batch(
    spark: SparkSession, folder: str, batch_df: DataFrame
) -> DataFrame:
    """Read the uploads in a ``stream_upload_paths`` micro-batch, plus the folder's empty files.

    A zero-byte file triggers a micro-batch but produces no row, so every batch includes them all.
    """
    files = _find_empty_files(
        all_files := _read_files(spark, spark.read, folder, "csv")
    )
    if paths := _collect_paths(batch_df):
        reader = spark.read.format("binaryFile").schema(all_files.schema)
        files = reader.load(list(map(filesystem.literal, paths))).union(files)
    return _to_uploads(_read_contents(files))


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per search page saved as ``<folder>/<crawl_id>/<page_no>.html``.

    Other files, such as the frames that a browser saves alongside a page, are skipped.
    """
    files = _read_files(spark, spark.read, folder, "html")
    files = files.union(_find_empty_files(files))
    return files.filter(F.col("path").rlike(_PAGE_PATH_PATTERN)).select(
        F.regexp_extract("path", _PAGE_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("crawl_id"),
        F.regexp_extract("path", _PAGE_PATH_PATTERN, 2)
        .try_cast("int")
        .alias("page_no"),
        F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"),
        F.lit(False).alias("timed_out"),
        F.col("path").alias("url"),
        F.lit(None).cast("int").alias("http_status"),
        _decode_content().alias("html"),
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return filesystem.is_directory(spark, path)


def _read_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    extension: str,
) -> DataFrame:
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    name_glob = f"*.{extension_glob}" if _is_directory(spark, path) else "*"
    reader = reader.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.load(
        filesystem.literal(path), recursiveFileLookup=True, pathGlobFilter=name_glob
    )


def _read_current_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at a path, excluding superseded and uncommitted versions."""
    files = _read_files(spark, spark.read, path, "csv")
    root = _to_hadoop_path(filesystem.get_qualified_uri(spark, path))
    version_pattern = rf"^((.{{{len(root)},}}?){VERSION_PATH_PATTERN})/"
    matches = [re.match(version_pattern, file) for file in _list_input_files(files)]
    folder_by_version = {match[1]: match[2] for match in matches if match}
    stale = set(folder_by_version).difference(
        *(
            list_live_versions(spark, folder)
            for folder in set(folder_by_version.values())
        )
    )
    if all(match and match[1] in stale for match in matches):
        raise FileNotFoundError(f"Input has no CSV file to read: {path}")
    files = files.union(_find_empty_files(files))
    return (
        files.filter(~F.regexp_extract("path", version_pattern, 1).isin(*stale))
        if stale
        else files
    )


def _list_input_files(files: DataFrame) -> list[str]:
    return [_to_hadoop_path(uri) for uri in files.inputFiles()]


def _to_hadoop_path(uri: str) -> str:
    """Normalize a URI to the format of the ``path`` column."""
    return unquote(uri).replace(":///", ":/", 1).rstrip("/")


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect the distinct paths. Safe because Spark's file listing is already on the driver."""
    return files.agg(F.collect_set("path")).first()[0]


def _create_paths_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    file_ids = pa.array(range(1, len(paths) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table({"path": pa.array(paths, "string"), "file_id": file_ids})
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return rows for zero-byte files, which Spark lists but skips, dated to sort as the oldest."""
    paths_df = _create_paths_df(files.sparkSession, _list_input_files(files))
    empty_files = paths_df.join(files.select("path"), "path", "left_anti")
    defaults = F.timestamp_seconds(F.lit(0)), F.lit(0), F.lit(b"")
    return empty_files.select("path", *defaults).toDF(*files.columns)


def _read_contents(files: DataFrame) -> DataFrame:
    """Return each file's text and ``digest``, reading small files whole and large ones in chunks."""
    spark = files.sparkSession
    is_large = F.col("length") > piece_bytes(spark)
    small_files = files.filter(~is_large).select(
        *("path", "modificationTime", _decode_content().alias("content")),
        F.sha2("content", 256).alias("digest"),
        F.lit(None).cast("bigint").alias("piece"),
    )
    if large_paths := _collect_paths(files.filter(is_large)):
        return small_files.unionByName(
            read_in_chunks(spark, large_paths, piece_bytes(spark))
        )
    return small_files


def _to_uploads(
    files: DataFrame, account_id: int | None = None, kind: str | None = None
) -> DataFrame:
    account_folder, kind_folder, name = (
        F.regexp_extract("path", _UPLOAD_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    account = F.coalesce(F.lit(account_id), account_folder.try_cast("bigint"))
    kind = F.coalesce(F.lit(kind), kind_folder)
    id_from_name = F.regexp_replace(name, r"\.[^.]*$", "").try_cast("bigint")
    # Epoch seconds go in the high bits; the hash distinguishes files modified in the same second.
    mtime_bits = F.shiftleft(F.unix_seconds("modificationTime"), 31)
    id_from_mtime = mtime_bits + F.shiftrightunsigned(
        F.xxhash64(account_folder, kind_folder, name), 33
    )
    return files.select(
        F.coalesce(id_from_name, id_from_mtime).alias("file_id"),
        account.alias("account_id"),
        kind.alias("kind"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
        F.concat_ws("/", account.cast("string"), kind, name, "digest").alias(
            "fingerprint"
        ),
        "path",
        "piece",
    )


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))
