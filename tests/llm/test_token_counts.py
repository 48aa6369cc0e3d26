import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostersift.llm import queries
from rostersift.llm.queries import BYTE_BPE_FILE
from rostersift.llm.token_counts import (
    count_tokens,
    load_counter,
    count_prefix_tokens,
    truncate_text,
)
from rostersift.llm.tokenizer_files import read_tokenizer_file
from rostersift.sources.scratch import materialize
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, create_documents_df
from tests.support.frames import to_multiset, read_rows

TEXT_FRAGMENTS = [
    *"ael'1.- \n\té🌱\xa0\x85\x1c",
    "re",
    "the",
    "ing",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(BYTE_BPE_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_document_token_counts_match_library(spark, sample_dir, count):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = queries.count_document_tokens(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 512,
        )
        assert count(text[:prefix_length]) <= 512
        assert prefix_length == len(text) or count(text[: prefix_length + 1]) > 512


@settings(deadline=None, max_examples=400)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_prefix_token_counts_match_encoding_each_prefix(count, text):
    deltas, _ = load_counter(read_tokenizer_file(BYTE_BPE_FILE)).steps(pa.array([text]))
    assert deltas.cumsum().tolist() == [
        count(text[: end + 1]) for end in range(len(text))
    ]


def test_counts_tokens_in_edge_case_texts(spark, count):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 20_000, "-" * 2_000]
    counts_df = count_tokens(
        create_documents_df(spark, texts, n_tokens="clash", note="stays"), BYTE_BPE_FILE
    )
    assert to_multiset(
        counts_df, "doc_id", "n_bytes", "n_tokens", "note"
    ) == to_multiset(
        (doc_id, len((text or "").encode()), count(text), "stays")
        for doc_id, text in enumerate(texts)
    )


def test_materialized_counts_support_any_token_limit(spark, count):
    text = "An understanding, they'll say 🌱"
    counts_df = materialize(
        count_tokens(create_documents_df(spark, [text]), BYTE_BPE_FILE), "counts"
    )
    limits_df = counts_df.withColumn("n", F.explode(F.lit([None, -1, *range(40)])))
    result_df = limits_df.select(
        "n", truncate_text(F.col("n")), count_prefix_tokens(F.col("n"))
    )
    prefixes = [text[:end] for end in range(len(text) + 1)]
    expected = [
        (n, max(p for p in prefixes if count(p) <= n), count(text[:n]))
        for n in range(40)
    ]
    assert to_multiset(result_df) == to_multiset(
        [(None, text, None), (-1, "", 0), *expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), BYTE_BPE_FILE).collect() == []
