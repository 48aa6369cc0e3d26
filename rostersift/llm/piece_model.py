"""SentencePiece vocabulary parsing and Viterbi segmentation."""

import functools
import struct
from collections.abc import Iterator

import numpy as np

from rostersift.llm.arrays import HASH_BASE

# Enum values from the SentencePiece model format: piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# SentencePiece scores an out-of-vocabulary character as the lowest score minus this penalty.
UNKNOWN_PENALTY = 10
SPACE_MARK = "▁"

_NO_PIECE = -1
_VERDICT_SLOTS = 1_048_573
# Chunk size in characters. For BPE, longer words are split into chunks and searched as a batch.
_STRETCH = 256
# Initial number of characters to re-segment on each side of a chunk boundary.
_FIRST_REACH = 8


class PieceModel:
    """Splits words into the pieces of a unigram or BPE model, matching SentencePiece's output.

    A unigram model selects the path with the highest total score. BPE scores are merge priorities,
    so their sum is meaningless. The BPE segmentation is instead the unique path on which every
    adjacent pair of pieces is unchanged when re-encoded in isolation, so the same search finds it
    by scoring all other transitions as -inf.

    In ``pieces`` and in the input words, a plain space represents the whitespace marker.
    """

    def __init__(self, model_bytes: bytes):
        fields = list(_iter_protobuf_fields(model_bytes))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(2, b"")))
        self.pieces = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        self.types = [entry.get(3, NORMAL) for entry in entries]
        self.unknown_id = self.types.index(UNKNOWN)
        self._kind = trainer_spec.get(3, UNIGRAM)
        if self._kind not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(self.types):
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are read."
            )

        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        normal_ids = [
            piece_id for piece_id, kind in enumerate(self.types) if kind == NORMAL
        ]
        self.score_of = {
            self.pieces[piece_id]: scores[piece_id] for piece_id in normal_ids
        }
        self._longest = max(map(len, self.score_of))
        keys = np.array(
            [_hash_piece(self.pieces[piece_id]) for piece_id in normal_ids], np.uint64
        )
        self._keys = np.sort(keys)
        self._key_ids = np.array(normal_ids, np.int32)[np.argsort(keys)]

        scores[self.unknown_id] = min(self.score_of.values()) - UNKNOWN_PENALTY
        step_scores = scores if self._kind == UNIGRAM else [0] * len(scores)
        self._step_scores = np.array([*step_scores, -np.inf], np.float32)
        self._verdicts = np.full(_VERDICT_SLOTS, -1, np.int64)
        # Cache boundary searches, since repetitive text produces identical boundary windows.
        self._search_seam = functools.lru_cache(maxsize=1024)(self._search_packed)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment words given as a flat array of code points and word offsets.

        Returns the id of the piece ending at each character, or -1 where no piece ends.
        """
        is_split = (np.diff(offsets) > _STRETCH) & (self._kind == BPE)
        boundary_spans = {
            boundary: slice(start, min(boundary + _STRETCH, stop))
            for start, stop in zip(
                offsets[:-1][is_split].tolist(), offsets[1:][is_split].tolist()
            )
            for boundary in range(start + _STRETCH, stop, _STRETCH)
        }
        chunk_offsets = np.sort(
            np.append(offsets, np.fromiter(boundary_spans, np.int64))
        )
        lengths = np.diff(chunk_offsets)
        path = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            positions = chunk_offsets[:-1][lengths == length, None] + np.arange(length)
            path[positions] = self._search(code_points[positions])
        for boundary, span in boundary_spans.items():
            self._close_seam(code_points[span], path[span], boundary - span.start)
        return path

    def _close_seam(
        self, code_points: np.ndarray, path: np.ndarray, boundary: int
    ) -> None:
        """Merge the BPE paths on either side of ``boundary`` into one segmentation, in place.

        Re-segments a growing window around the boundary until its outermost pieces are unchanged.
        Every adjacent pair is then stable under BPE, which holds only for the correct path.
        """
        radius = _FIRST_REACH
        while True:
            start = max(boundary - radius, 0)
            stop = min(boundary + radius, len(path))
            while start and path[start - 1] == _NO_PIECE:
                start -= 1
            while path[stop - 1] == _NO_PIECE:
                stop += 1
            old = path[start:stop]
            new = self._search_seam(code_points[start:stop].tobytes())
            first_end = np.argmax(old != _NO_PIECE)
            left_matches = start == 0 or new[first_end] == old[first_end]
            right_matches = stop == len(path) or new[-1] == old[-1]
            if left_matches and right_matches:
                path[start:stop] = new
                return
            radius *= 4

    def _search_packed(self, word: bytes) -> np.ndarray:
        return self._search(np.frombuffer(word, "<u4")[None])[0]

    def _search(self, words: np.ndarray) -> np.ndarray:
        """Return the Viterbi paths for a batch of equal-length words, as rows of code points."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        best_scores = np.zeros((n_words, length + 1), np.float32)
        last_piece = np.full((n_words, length + 1), _NO_PIECE, np.int32)
        backpointer = np.zeros((n_words, length + 1), np.int32)
        hashes = np.zeros((n_words, length), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[:, starts] = hashes[:, starts] * HASH_BASE + (
                words[:, end - 1, None] + 1
            )
            pieces = self._find(hashes[:, starts])
            pieces[pieces[:, -1] == _NO_PIECE, -1] = self.unknown_id
            if self._kind == BPE:
                has_piece = pieces != _NO_PIECE
                allowed = self._stay_apart(
                    last_piece[:, starts][has_piece], pieces[has_piece]
                )
                pieces[has_piece] = np.where(allowed, pieces[has_piece], _NO_PIECE)
            totals = best_scores[:, starts] + self._step_scores[pieces]
            best_idx = totals.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                totals[rows, best_idx],
                pieces[rows, best_idx],
            )
            backpointer[:, end] = starts.start + best_idx

        path = np.full((n_words, length), _NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while rows.size:
            path[rows, ends - 1] = last_piece[rows, ends]
            ends = backpointer[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self._keys[:-1], hashes)
        return np.where(self._keys[slots] == hashes, self._key_ids[slots], _NO_PIECE)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE leaves each pair unchanged, caching results in a fixed-size table."""
        n_pieces = len(self.pieces)
        pairs = (left.astype(np.int64) + 1) * n_pieces + right
        entries = self._verdicts[pairs % _VERDICT_SLOTS]
        is_miss = entries >> 1 != pairs
        if is_miss.any():
            misses, inverse = np.unique(pairs[is_miss], return_inverse=True)
            computed = 2 * misses + [
                self._keeps(pair // n_pieces - 1, pair % n_pieces)
                for pair in misses.tolist()
            ]
            self._verdicts[misses % _VERDICT_SLOTS], entries[is_miss] = (
                computed,
                computed[inverse],
            )
        return entries & 1

    def _keeps(self, left: int, right: int) -> bool:
        ids = (
            piece_id
            for piece_id in (left, right)
            if piece_id not in (_NO_PIECE, self.unknown_id)
        )
        expected = [self.pieces[piece_id] for piece_id in ids]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self.score_of.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            merge_idx = scores.index(max(scores))
            if scores[merge_idx] == -np.inf:
                break
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == expected


def _hash_piece(piece: str) -> int:
    base = int(HASH_BASE)
    return (
        functools.reduce(lambda acc, char: acc * base + ord(char) + 1, piece, 0) % 2**64
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Needed because the SentencePiece library does not expose a model's type information.
    """
    position = 0

    def read_varint() -> int:
        nonlocal position
        value, shift, byte = 0, 0, 0x80
        while byte & 0x80:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
        return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + length]
            position += length
