"""SentencePiece encoding and decoding for DataFrames, using a batched Viterbi search."""

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rostersift.llm import arrays
from rostersift.llm.arrays import WordCache, Words
from rostersift.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from rostersift.llm.tasks import SLICE_BYTES, make_arrow_udf, map_texts, struct_array
from rostersift.llm.tokenizer_files import read_tokenizer_file

# The text that SentencePiece emits when decoding the unknown piece.
UNKNOWN_SURFACE = " ⁇ "


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ids, n_tokens and round_trip (whether the ids decode to exactly the original text).

    The ids match the sentencepiece library's output, without BOS or EOS ids. A round trip fails
    when encoding is lossy: normalization changes the text, U+2581 is read as a space, or the text
    has unknown characters and the model has no byte fallback.

    Null text is treated as empty and has no ids. Text is never truncated, and each row is encoded
    independently, including duplicates. Existing columns with these three names are overwritten;
    all others are preserved. Empty input returns no rows.
    """
    model_file = read_tokenizer_file(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(model_file)
        ids, offsets = codec.encode(texts)
        return struct_array(
            {
                "ids": arrays.list_array(ids, offsets),
                "n_tokens": np.diff(offsets),
                "round_trip": pc.equal(codec.decode(ids, offsets), texts),
            }
        )

    encoded = map_texts(encode, "ids array<int>, n_tokens long, round_trip boolean")
    return docs.withColumns(
        {name: encoded[name] for name in ("ids", "n_tokens", "round_trip")}
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ids column into a text column, replacing it if it exists.

    Null or empty ids decode to an empty string. Control pieces are skipped, a null or out-of-range
    id is treated as the unknown piece, and each byte piece that is not part of valid UTF-8 becomes
    U+FFFD. Lists are never truncated, and each row is decoded independently, including duplicates.
    Empty input returns no rows.
    """
    model_file = read_tokenizer_file(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        codec = load_codec(model_file)
        lengths = pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
        texts = []
        for row_slice in arrays.slice_by_size(4 * lengths, SLICE_BYTES):
            ids = pc.fill_null(id_lists[row_slice].flatten(), -1).to_numpy()
            texts.append(
                codec.decode(ids, arrays.lengths_to_offsets(lengths[row_slice]))
            )
        return pa.concat_arrays(texts)

    return encoded.withColumn("text", make_arrow_udf(decode, "string")("ids"))


class PieceCodec:
    """Batch encoder and decoder for piece ids. Uses sentencepiece only for normalization."""

    def __init__(self, model_file: bytes):
        self._model = model = PieceModel(model_file)
        self._normalize = SentencePieceProcessor(model_proto=model_file).normalize
        self._memo = WordCache(self._segment)

        types = np.array(model.types)
        self._byte_ids = np.flatnonzero(types == BYTE).astype(np.int32)
        self._is_control = types == CONTROL
        self._surfaces = pa.array(
            map(_get_surface_bytes, model.pieces, model.types), pa.large_binary()
        )
        # A model that adds or trims leading spaces drops one when decoding.
        drops_space = self._normalize("  a").count(SPACE_MARK) != 2
        self._drops_space = np.array(
            [drops_space and piece[0] == " " for piece in model.pieces]
        )

        # It is safe to split between two characters that are never adjacent within a piece.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        data, offsets = arrays.flat_bytes(pa.array(model.score_of))
        within_piece = np.diff(arrays.offsets_to_run_ids(offsets)) == 0
        self._can_cut[data[:-1][within_piece], data[1:][within_piece]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of piece ids and per-text offsets."""
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, offsets = arrays.flat_bytes(pa.array(normalized, pa.string()))
        words = Words.cut(data, offsets, self._can_cut[data[:-1], data[1:]])
        ids, offsets = words.join(self._memo(words.distinct), np.int32)
        return (
            (ids, offsets) if self._byte_ids.size else self._merge_unknown(ids, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode flat piece ids and per-text offsets, as returned by ``encode``, into texts."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        has_surface = ~self._is_control[ids]
        ids = ids[has_surface]
        offsets = arrays.lengths_to_offsets(has_surface)[offsets]
        data, byte_offsets = arrays.flat_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        starts[non_empty_rows] += self._drops_space[ids[offsets[non_empty_rows]]]
        content = data.tobytes()
        texts = [
            _decode_utf8(content[start:stop]) for start, stop in zip(starts, stops)
        ]
        return pa.array(texts, pa.string())

    def _segment(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Segment each word and return its piece ids packed as bytes."""
        strings = words.cast(pa.string())
        ids_by_end_position = self._model.segment(*arrays.code_points(strings))

        # Use one entry per byte so that an unknown character can expand into byte fallback pieces.
        data, byte_offsets = arrays.flat_bytes(strings)
        is_char_start = (data & 0xC0) != 0x80
        ids = ids_by_end_position[np.cumsum(is_char_start) - 1]
        keep_mask = is_char_start & (ids >= 0)
        if self._byte_ids.size:
            is_unknown = ids == self._model.unknown_id
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
            keep_mask |= is_unknown
        return arrays.binary_array(
            ids[keep_mask], arrays.lengths_to_offsets(keep_mask)[byte_offsets]
        )

    def _merge_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces within each text into one."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unknown_id) | (ids[1:] != ids[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], arrays.lengths_to_offsets(keep_mask[:-1])[offsets]


@functools.lru_cache(maxsize=1)
def load_codec(model_file: bytes) -> PieceCodec:
    """Return a cached codec. All tasks in a Python worker share it and its word cache."""
    return PieceCodec(model_file)


def _get_surface_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {NORMAL: piece, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[piece_type].encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))
