import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostersift.llm import grammar, queries
from rostersift.llm.byte_bpe import ByteBpe, load_byte_bpe
from rostersift.llm.queries import BYTE_BPE_FILE
from rostersift.llm.token_shards import read_tokens, write_token_shards
from rostersift.llm.tokenizer_files import read_tokenizer_file
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
)
from tests.support import frames
from tests.support.frames import to_multiset, flaky, read_rows

TEXT_FRAGMENTS = [*"ab'1. \n\té\xa0\u2003\x1c", "re", "<|", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer_file(BYTE_BPE_FILE))


def expected_stream(library, rows):
    start = 0
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


def open_test_shard(ids):
    """Compress the token IDs into a shard and open it from a buffer, between two padding shards."""
    shard, padding_shard = (
        grammar.compress_tokens(np.array(token_ids, np.uint32))
        for token_ids in (ids, range(9))
    )
    return grammar.GrammarFile(
        pa.BufferReader(padding_shard + shard + padding_shard), len(padding_shard)
    )


def test_sample_documents_round_trip_in_order(spark, sample_dir, library):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    assert to_multiset(
        queries.token_shard_round_trip(spark, sample_dir)
    ) == to_multiset(
        (doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, start, token_bytes in expected_stream(library, rows)
    )


def test_edge_case_rows_round_trip_with_many_shards_and_task_failures(
    spark, tmp_path, library
):
    rows = [
        *enumerate([LONG_TEXT, *EDGE_CASE_TEXTS], -1),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    docs = flaky(create_df(spark, DOCUMENT_SCHEMA, rows, start="clash", shard=1))
    with frames.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = write_token_shards(
            docs, str(tmp_path), BYTE_BPE_FILE, 0, shard_tokens=10
        )
    expected = list(expected_stream(library, rows))
    assert index_df.select("shard").distinct().count() > 4
    assert to_multiset(read_tokens(index_df, str(tmp_path))) == to_multiset(expected)

    slice_columns = {
        "shard_start": F.col("shard_start") + 400_000,
        "n_tokens": F.lit(64),
    }
    slice_df = read_tokens(
        index_df.filter("doc_id = -1").withColumns(slice_columns), str(tmp_path)
    )
    assert slice_df.first().ids == expected[0][2][4 * 400_000 :][: 4 * 64]


@pytest.mark.parametrize(("max_file_bytes", "file_count"), [(10**9, 1), (1, 3)])
def test_shard_files_roll_over_at_size_limit(
    spark, tmp_path, library, max_file_bytes, file_count
):
    rows = [(doc_id, LONG_TEXT) for doc_id in range(3)]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    output_dir = str(tmp_path)
    with frames.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        index_df = write_token_shards(
            docs, output_dir, BYTE_BPE_FILE, 0, 10, max_file_bytes
        )
    assert index_df.select("shard").distinct().count() == len(rows)
    assert len(list((tmp_path / "shards").iterdir())) == file_count
    *_, token_bytes = next(expected_stream(library, rows))
    assert to_multiset(read_tokens(index_df, output_dir)) == to_multiset(
        (n, n * len(token_bytes) // 4, token_bytes) for n, _ in rows
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    index_df = write_token_shards(
        create_documents_df(spark, []), str(tmp_path), BYTE_BPE_FILE, 0
    )
    assert read_tokens(index_df, str(tmp_path)).collect() == []


@settings(deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(library, texts):
    bpe = load_byte_bpe(read_tokenizer_file(BYTE_BPE_FILE))
    ids, offsets = bpe.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [library.encode(text).ids for text in texts]


@settings(deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3)), st.integers(1, 300))), st.data())
def test_arbitrary_token_ranges_round_trip(runs, data):
    ids = [token_id for pattern, repeats in runs for token_id in pattern * repeats]
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = open_test_shard(ids)
    assert reader.read(0, len(ids)).tolist() == ids
    assert reader.read(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("vocabulary", [2**16 - 1, 2**16, 70_000])
def test_large_vocabularies_round_trip(vocabulary):
    ids = np.tile(np.random.default_rng(0).permutation(vocabulary), 6)
    assert np.array_equal(open_test_shard(ids).read(5, len(ids)), ids[5:])


def test_nested_grammar_rules_compress_repeated_sequences():
    ids = np.tile(
        np.random.default_rng(0).integers(50_000, size=100, dtype=np.uint32), 1000
    )
    assert len(grammar.compress_tokens(ids)) < ids.nbytes / 100


def test_out_of_bounds_read_raises_index_error():
    with pytest.raises(IndexError):
        open_test_shard([1, 2, 3]).read(1, 4)


def test_rejects_tokenizer_without_per_word_encoding_support():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_tokenizer_file("word_bpe_49k.json"))
