"""Read large text files as line-aligned chunks, each built by the task reading its byte range."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersift.operators.keyed import broadcast_if_small
from rostersift.sources import filesystem
from rostersift.sources.scratch import materialize

_LINE_POSITION_COLUMNS = ["uri", "range_start", "line_id"]
_BYTE_ORDER_MARK = "\ufeff"


def read_in_chunks(
    spark: SparkSession, paths: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Read files of any size into ``content`` chunks of roughly ``chunk_bytes`` bytes.

    Concatenating a file's chunks reproduces its text exactly. ``piece`` is the chunk's zero-based
    line offset. Each row also carries the file's ``path``, ``modificationTime`` and ``digest``,
    which is independent of the chunk boundaries.
    """
    chunks = materialize(_read_line_chunks(spark, paths, chunk_bytes), "file-pieces")
    metadata = materialize(_compute_chunk_metadata(chunks), "piece-places")
    text = F.left("content", F.length("content") - F.col("has_added_end").cast("int"))
    content = F.concat(F.when(F.col("lost_mark"), _BYTE_ORDER_MARK).otherwise(""), text)
    chunks = chunks.join(
        broadcast_if_small(metadata), _LINE_POSITION_COLUMNS
    ).withColumn("content", content)

    lines = chunks.select("uri", "piece", F.posexplode(F.split("content", "\n")))
    line_no = F.col("piece") + F.col("pos")
    line = F.col("col")
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), line_no, line))) for seed in range(2)
    )
    digests = (
        lines.filter(line != "")
        .groupBy("uri")
        .agg(F.concat_ws("-", *digest_parts).alias("digest"))
    )
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("path")
    chunks = chunks.join(
        broadcast_if_small(materialize(digests, "digests")), "uri", "left"
    )
    return chunks.select(path, "modificationTime", "content", "digest", "piece")


def _compute_chunk_metadata(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's line offset and flag a stripped BOM or an added trailing newline.

    Spark strips the 3-byte byte order mark and does not report whether the last line ended in a
    1-byte newline. Both are inferred from the difference between total line size and file size.
    """
    file_window = Window.partitionBy("uri")
    cumulative_lines = F.sum("line_count").over(
        file_window.orderBy(_LINE_POSITION_COLUMNS)
    )
    line_offset = cumulative_lines - F.col("line_count")
    is_last = cumulative_lines == F.sum("line_count").over(file_window)
    size_diff = F.sum("size").over(file_window) - F.col("file_size")
    return chunks.select(
        *_LINE_POSITION_COLUMNS,
        line_offset.alias("piece"),
        ((line_offset == 0) & (size_diff < 0)).alias("lost_mark"),
        (is_last & (size_diff % len(_BYTE_ORDER_MARK.encode()) != 0)).alias(
            "has_added_end"
        ),
    )


def _read_line_chunks(
    spark: SparkSession, paths: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Read consecutive lines into chunks, avoiding the full shuffle an aggregation would need."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris, lines = batch["uri"], batch["content"]
            chunk_ids = (
                np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
                // chunk_bytes
            )
            is_boundary = pc.not_equal(uris[1:], uris[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_boundary = (
                is_boundary
                | (np.diff(batch["range_start"]) != 0)
                | (np.diff(chunk_ids) != 0)
            )
            offsets = np.flatnonzero(np.r_[True, is_boundary, True]).astype(np.int32)
            line_groups = pa.ListArray.from_arrays(offsets, lines)
            sizes = pa.array(np.add.reduceat(batch["size"].to_numpy(), offsets[:-1]))
            yield (
                batch.drop_columns(["size", "content"])
                .take(offsets[:-1])
                .append_column("size", sizes)
                .append_column(
                    "content", pc.binary_join(line_groups, pa.scalar("", lines.type))
                )
                .append_column("line_count", line_groups.value_lengths())
            )

    lines = spark.read.text(list(map(filesystem.literal, paths)), lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("modificationTime"),
        F.col("_metadata.file_size"),
        (F.octet_length("value").cast("bigint") + 1).alias("size"),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("content"),
    )
    return lines.mapInArrow(
        concat_lines, lines.schema.toNullable().add("line_count", "integer")
    )
