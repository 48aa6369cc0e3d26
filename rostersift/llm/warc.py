"""Store web pages in indexed WARC archives for random access without full scans.

A folder contains ``archives`` (standard ``.warc.gz`` files) and ``index`` (a Parquet table with the
offset, length, URL and digest of every record). Readers select index rows with any filter or join,
and only those byte ranges are fetched. The archives become visible when the index is committed.
"""

import itertools
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.llm import task_files
from rostersift.llm.arrays import slice_by_size
from rostersift.llm.tasks import (
    Batches,
    make_batch_builder,
    map_batches,
    iter_rows,
    sanitize_text,
)
from rostersift.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    Payload,
    Record,
    decode_record,
    encode_record,
)
from rostersift.operators.keyed import skew_join
from rostersift.sources import filesystem
from rostersift.sources.scratch import materialize, scratch_scope

INDEX_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_digest string,
    payload_bytes long, file string, offset long, length long"""
PAGES_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_digest string,
    payload binary"""

# Reading across a gap this small is cheaper than another request.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 4 * 2**20

Location = tuple[str, int, int]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 10**9,
    archived_at: datetime | None = None,
) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html), and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id becomes the
    response record and the rest become revisits. Record ids are unique, so responses are written
    first for the revisits to reference. Fails if the folder already contains an index.

    Null html becomes an empty payload, and html is never truncated. Duplicate rows each get a
    record, and rows tied for the largest page_id are all responses. A null page_id ranks lowest.
    Other columns are ignored. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"There are archives in {folder} already.")
    archive_folder = filesystem.get_qualified_uri(spark, f"{folder}/archives")
    date = f"{(archived_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    to_batches = make_batch_builder(INDEX_SCHEMA)

    def write_partition(batches: Batches) -> Batches:
        return to_batches(
            _write_files(iter_rows(batches), archive_folder, date, max_file_bytes)
        )

    def write_records(df: DataFrame, payload: Column, original: Column) -> DataFrame:
        metadata = "payload_digest", "payload_bytes"
        columns = (
            "page_id",
            "url",
            original.alias("original"),
            payload.alias("payload"),
            *metadata,
        )
        return map_batches(df.select(*columns), write_partition, INDEX_SCHEMA)

    payload = sanitize_text("html").cast("binary")
    is_large = F.col("payload_bytes") >= min_revisit_bytes
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    pages = pages.withColumn("content", F.when(is_large, F.sha2("payload", 256)))
    with scratch_scope(spark):
        large_pages = materialize(
            pages.filter(is_large).drop("payload"), "large-payloads"
        )
        originals = (
            large_pages.groupBy("content")
            .agg(F.count("*").alias("copies"), F.max("page_id").alias("original_id"))
            .filter(F.col("copies") > 1)
        )
        # Materialize so Spark knows the size and shuffles pages only if it cannot broadcast this.
        originals = materialize(originals.drop("copies"), "repeated-payloads")
        is_revisit = F.isnotnull("original_id") & ~F.equal_null(
            "original_id", "page_id"
        )
        deduped = skew_join(pages, originals, ["content"], "left").filter(~is_revisit)
        responses = materialize(
            write_records(deduped, F.col("payload"), F.lit(None)), "responses"
        )

        targets = responses.groupBy(
            F.col("page_id").alias("original_id"), "payload_digest"
        ).agg(F.min(F.struct(*Capture._fields)).alias("original"))
        duplicates = skew_join(large_pages, originals, ["content"]).filter(is_revisit)
        duplicates = skew_join(duplicates, targets, ["original_id", "payload_digest"])
        revisits = write_records(duplicates, F.lit(b""), F.col("original"))
        responses.union(revisits).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one ``INDEX_SCHEMA`` row per record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index rows as a DataFrame with ``PAGES_SCHEMA``.

    All values are read from the archives. A revisit resolves to the payload of its response, even
    if that response is not in ``index_df``. Only index rows are shuffled. URLs are percent-encoded,
    or null if the page had none. A corrupt record raises an error.
    """
    spark = index_df.sparkSession
    archive_folder = filesystem.get_qualified_uri(spark, f"{folder}/archives")
    to_batches = make_batch_builder(PAGES_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_size(
                batch["payload_bytes"].to_numpy(), 4 * MAX_READ_BYTES
            ):
                locations = [(row[1:4], row[4:]) for row in iter_rows([batch[chunk]])]
                records = _fetch_records(
                    archive_folder, itertools.chain.from_iterable(locations)
                )
                yield from to_batches(
                    records[loc]._replace(payload=records[source_loc].payload)
                    for loc, source_loc in locations
                )

    location = F.struct("file", "offset", "length")
    responses = (
        read_index(spark, folder)
        .filter(F.col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(F.min(location).alias("response"))
    )
    source = F.when(F.col("record_type") == REVISIT, F.col("response")).otherwise(
        location
    )
    index_df = index_df.select(read_index(spark, folder).columns)
    requests = skew_join(index_df, responses, ["payload_digest"], "left").select(
        "payload_bytes",
        *("file", "offset", "length"),
        *(
            source[name].alias(f"source_{name}")
            for name in ("file", "offset", "length")
        ),
    )
    # Index rows are tiny but expensive to process, so pin the partition count to avoid coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_extent = requests.repartition(
        num_partitions, "file", F.floor(F.col("offset") / MAX_READ_BYTES)
    )
    return map_batches(
        by_extent.sortWithinPartitions("file", "offset"), read_partition, PAGES_SCHEMA
    )


def _write_files(
    pages: Iterator[tuple], folder: str, date: str, max_file_bytes: int
) -> Iterator[tuple]:
    """Write pages to new archive files, yielding an index row for each."""
    for first in pages:
        name = task_files.unique_name(".warc.gz")
        offset = 0
        with task_files.create(folder, name) as file:
            for page_id, url, original, content, digest, size in itertools.chain(
                [first], pages
            ):
                page = Capture(page_id, url, name, offset)
                original = original and Capture(**original)
                member = encode_record(
                    page, Payload(content, digest, size), original, date
                )
                file.write(member)
                type_fields = (
                    (REVISIT, original.page_id) if original else (RESPONSE, None)
                )
                yield page_id, url, *type_fields, digest, size, name, offset, len(
                    member
                )
                offset += len(member)
                if offset >= max_file_bytes:
                    break


def _fetch_records(
    folder: str, locations: Iterable[Location]
) -> dict[Location, Record]:
    """Read each record once, in file order, coalescing nearby records into a single request."""
    records = {}
    for name, file_locations in itertools.groupby(
        sorted(set(locations)), key=lambda loc: loc[0]
    ):
        ranges = [location[1:] for location in file_locations]
        reads = task_files.coalesce_ranges(ranges, MAX_GAP_BYTES, MAX_READ_BYTES)
        with task_files.open_for_ranges(folder, name) as file:
            for start, stop, covered in reads:
                buffer = memoryview(file.read_at(stop - start, start))
                for offset, length in ranges[covered]:
                    records[name, offset, length] = decode_record(
                        buffer[offset - start :][:length]
                    )
    return records
