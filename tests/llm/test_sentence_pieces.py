import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rostersift.llm import queries
from rostersift.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from rostersift.llm.queries import PIECE_MODEL_FILE
from rostersift.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    load_codec,
)
from rostersift.llm.tokenizer_files import read_tokenizer_file
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    create_df,
)
from tests.support.frames import read_rows

# A synthetic unigram vocabulary where the longest match is not always the highest-scoring one.
UNIGRAM_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3.5,
    "c": -4,
    "ab": -4.25,
    "bc": -2.125,
    "abc": -9,
    "▁a": -4.0625,
}


def build_model_bytes(scores, piece_type=NORMAL):
    def serialize_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def serialize_piece(text, score, type_code):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_code),
        )

    pieces = (
        serialize_piece(text, score, piece_type) for text, score in scores.items()
    )
    return serialize_piece("<unk>", 0, UNKNOWN) + b"".join(pieces)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL_FILE))


def assert_matches_library(library, codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert codec.decode(ids, offsets).to_pylist() == [
        library.decode(token_ids) for token_ids in expected
    ]


def test_sample_document_token_ids_match_library(spark, sample_dir, library):
    encoded = {
        row.doc_id: row
        for row in queries.encode_sentence_piece_ids(spark, sample_dir).collect()
    }
    for row in read_rows(sample_dir, "documents"):
        ids = library.encode(row["text"])
        assert encoded[row["doc_id"]] == (row["doc_id"], ids, len(ids), True)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the ing▁\n.é漢")))
def test_arbitrary_text_token_ids_match_library(library, texts):
    assert_matches_library(
        library, load_codec(read_tokenizer_file(PIECE_MODEL_FILE)), texts
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.text("ab =-é▁ѿ", min_size=1, max_size=3), st.integers(1, 400))
    )
)
def test_repeated_patterns_across_chunk_boundaries_match_library(library, runs):
    text = "".join(unit * repeats for unit, repeats in runs)
    assert_matches_library(
        library, load_codec(read_tokenizer_file(PIECE_MODEL_FILE)), [text, text[1:]]
    )


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "=", "abc", "".join(random.Random(0).choices("acgt", k=100_000))],
    ids=["letter", "space", "rule", "period", "random"],
)
def test_long_run_is_not_searched_one_character_at_a_time(library, monkeypatch, unit):
    original_search = PieceModel._search
    step_counts = []

    def search_spy(model, words):
        step_counts.append(words.shape[1])
        return original_search(model, words)

    monkeypatch.setattr(PieceModel, "_search", search_spy)
    text = unit * (100_000 // len(unit))
    assert_matches_library(
        library, load_codec(read_tokenizer_file(PIECE_MODEL_FILE)), [text]
    )
    assert 0 < sum(step_counts) < len(text) / 5


@settings(deadline=None)
@given(st.lists(st.text("abc é")))
def test_unigram_model_selects_highest_scoring_segmentation(texts):
    model_bytes = build_model_bytes(UNIGRAM_SCORES)
    assert_matches_library(
        SentencePieceProcessor(model_proto=model_bytes), load_codec(model_bytes), texts
    )


def test_edge_case_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 2_000]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts, ids="clash", note="stays"), PIECE_MODEL_FILE
    )
    rows = sorted(decode_pieces(encoded_df, PIECE_MODEL_FILE).collect())
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip and row.note == "stays" for row in rows)


def test_literal_whitespace_marker_fails_round_trip(spark):
    assert (
        not encode_pieces(create_documents_df(spark, ["a▁b"]), PIECE_MODEL_FILE)
        .first()
        .round_trip
    )


def test_decodes_null_empty_and_invalid_token_ids(spark, library):
    truncated_utf8_ids = [
        1,
        *library.encode("a"),
        *map(library.piece_to_id, ["<0xE2>", "<0x82>"]),
        2,
    ]
    rows = enumerate([None, [], truncated_utf8_ids, [None, -5, 10**6]])
    decoded_df = decode_pieces(
        create_df(spark, "doc_id long, ids array<int>", rows), PIECE_MODEL_FILE
    )
    assert collect_column_by_id(decoded_df, "text") == [
        "",
        "",
        library.decode(truncated_utf8_ids),
        " ⁇ " * 3,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(create_documents_df(spark, []), PIECE_MODEL_FILE).collect() == []
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_model_bytes(UNIGRAM_SCORES, USER_DEFINED))
