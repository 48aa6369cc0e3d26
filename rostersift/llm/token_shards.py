"""Store a corpus as a single stream of token ids in indexed, Re-Pair compressed shards.

A corpus folder contains ``shards`` (files in the ``grammar`` format) and ``index`` (a Parquet table
of document locations). The corpus becomes visible when the index is committed. Shards are small so
that reading a document loads only a small grammar, and each file holds many to avoid small files.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersift.llm import arrays, grammar, task_files
from rostersift.llm.byte_bpe import ByteBpe, load_byte_bpe
from rostersift.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    iter_rows,
    iter_text_slices,
    sanitize_text,
)
from rostersift.llm.tokenizer_files import read_tokenizer_file
from rostersift.operators.keyed import skew_join
from rostersift.sources import filesystem

DEFAULT_SHARD_TOKENS = 2**20

_INDEX_SCHEMA = """doc_id long, n_tokens long, shard struct<file: string, offset: long>, shard_start long,
    part long, part_start long"""
_ROWS_PER_BATCH = 10_000


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = DEFAULT_SHARD_TOKENS,
    max_file_bytes: int = 10**9,
) -> DataFrame:
    """Write each document's token ids, followed by ``eos_id``, in ascending doc_id order.

    Returns the index from ``read_token_index``. A shard holds whole documents and is closed soon
    after reaching ``shard_tokens``. Each task appends shards to a file and rolls over at
    ``max_file_bytes``. Fails if the folder already contains a corpus.

    Null text is treated as empty and produces only ``eos_id``. A very long text produces an
    oversized shard. Rows are not deduplicated: doc_id ties are ordered by text hash, and null ids
    sort last. Other columns are ignored. Empty input produces an empty index.
    """
    tokenizer_file = read_tokenizer_file(tokenizer_path)
    shard_folder = filesystem.get_qualified_uri(docs.sparkSession, f"{folder}/shards")

    def write_partition(batches: Batches) -> Batches:
        encoded = _encode(batches, load_byte_bpe(tokenizer_file), eos_id)
        shards = _pack_shards(encoded, shard_tokens)
        tokens_written = 0
        for doc_ids, lengths, location in _write_files(
            shards, shard_folder, max_file_bytes
        ):
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": lengths,
                    "shard": pa.repeat(location, len(starts)),
                    "shard_start": starts,
                    "part": np.full(len(starts), TaskContext.get().partitionId()),
                    "part_start": tokens_written + starts,
                }
            )
            tokens_written += lengths.sum()

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_texts, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_token_index(docs.sparkSession, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, start (global token offset), n_tokens, shard and shard_start.

    A shard is identified by its ``file`` and its byte ``offset`` within that file.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # This unpartitioned window processes only one row per write task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partitions = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part", F.zeroifnull(F.sum("total").over(preceding)).alias("before")
    )
    start = F.col("before") + F.col("part_start")
    return skew_join(index, partitions, ["part"]).select(
        "doc_id", start.alias("start"), "n_tokens", "shard", "shard_start"
    )


def read_tokens(index_df: DataFrame, folder: str) -> DataFrame:
    """Decode the given index rows into doc_id, start and ids (packed as little-endian uint32).

    Only the requested ranges are decoded. To read part of a document, such as a training window,
    adjust shard_start and n_tokens first. A range that extends past its shard raises an error.
    """
    shard_folder = filesystem.get_qualified_uri(
        index_df.sparkSession, f"{folder}/shards"
    )

    def read_partition(batches: Batches) -> Batches:
        for (name, offset), rows in itertools.groupby(
            iter_rows(batches), lambda row: row[:2]
        ):
            with task_files.open_for_ranges(shard_folder, name) as file:
                shard = grammar.GrammarFile(file, offset)
                for batch_rows in itertools.batched(rows, _ROWS_PER_BATCH):
                    yield from _decode(shard, batch_rows)

    # Index rows are tiny but expensive to process, so pin the partition count to avoid coalescing.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_shard = (
        index_df.select(
            "shard.file", "shard.offset", "shard_start", "n_tokens", "doc_id", "start"
        )
        .repartition(num_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset", "shard_start")
    )
    return map_batches(by_shard, read_partition, "doc_id long, start long, ids binary")


def _encode(batches: Batches, bpe: ByteBpe, eos_id: int) -> Iterator[tuple]:
    """Tokenize chunks of documents, yielding (doc_ids, lengths, concatenated token ids)."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], BATCH_BYTES):
            ids, offsets = bpe.encode(batch["text"][chunk])
            yield batch["doc_id"][chunk], np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], eos_id
            )


def _pack_shards(chunks: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    while True:
        buffer, token_count = [], 0
        while token_count < shard_tokens and (chunk := next(chunks, None)):
            buffer.append(chunk)
            token_count += len(chunk[-1])
        if not buffer:
            return
        doc_ids, lengths, ids = zip(*buffer)
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)


def _write_files(
    shards: Iterator[tuple], folder: str, max_file_bytes: int
) -> Iterator[tuple]:
    """Write shards to new files, yielding (doc_ids, lengths, location) for each shard."""
    shard = next(shards, None)
    while shard:
        name = task_files.unique_name(".repair")
        offset = 0
        with task_files.create(folder, name) as file:
            while shard and offset < max(max_file_bytes, 1):
                doc_ids, lengths, ids = shard
                yield doc_ids, lengths, {"file": name, "offset": offset}
                offset += file.write(grammar.compress_tokens(ids))
                shard = next(shards, None)


def _decode(shard: grammar.GrammarFile, rows: tuple[tuple, ...]) -> Batches:
    *_, shard_starts, lengths, doc_ids, starts = zip(*rows)
    ranges = list(zip(shard_starts, lengths))
    reads = task_files.coalesce_ranges(
        ranges, grammar.MARK_INTERVAL, DEFAULT_SHARD_TOKENS // 8
    )
    for read_start, read_stop, covered in reads:
        ids = shard.read(read_start, read_stop).astype("<u4", copy=False)
        packed = [
            ids[start - read_start :][:length].tobytes()
            for start, length in ranges[covered]
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[covered], pa.int64()),
                "start": pa.array(starts[covered], pa.int64()),
                "ids": pa.array(packed, pa.binary()),
            }
        )
