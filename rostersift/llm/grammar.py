"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token ids, and its file format.

A file contains one or more concatenated shards. Each shard has these sections, all little-endian:

    header      "RePair01", then the terminal, rule and sequence symbol counts as uint64
    terminals   uint32: the token id of each terminal; terminal symbols are numbered from 0
    lengths     uint32: each rule's expanded length in tokens; rules are numbered after terminals
    marks       uint64: seek index with the token position of every 1,024th sequence symbol
    rules       two symbols each
    sequence    symbols

Symbols are uint16 if there are at most 65,536 of them, and uint32 otherwise.
"""

import struct

import numpy as np
import pyarrow as pa

from rostersift.llm import arrays

MAGIC = b"RePair01"
MARK_INTERVAL = 1024
# Storing a rule and its length costs four symbols, so replacing a rarer pair would grow the file.
MIN_PAIR_COUNT = 5
# Stop compressing once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.05

_HEADER = struct.Struct("<8s3Q")
_LOOKUP_BITS = 19
_NO_RULE = np.iinfo(np.uint16).max


def compress_tokens(ids: np.ndarray) -> bytes:
    """Compress a sequence of fewer than 2**32 token ids into a serialized shard.

    Standard Re-Pair creates one rule at a time. Here each pass creates rules for many of the most
    frequent pairs at once. Where occurrences overlap, the more frequent pair takes precedence.
    """
    terminals = np.flatnonzero(np.bincount(ids))
    symbol_type = _symbol_type(len(terminals) + 1)
    id_to_symbol = np.zeros(ids.max(initial=0) + 1, symbol_type)
    id_to_symbol[terminals] = np.arange(len(terminals))
    sequence = id_to_symbol.take(ids)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), np.uint32)

    gain = 1.0
    while gain >= MIN_GAIN and len(sequence) > 1:
        # Reserve half of the unused symbols for the new pairs that this pass produces.
        max_rules = (np.iinfo(symbol_type).max + 1 - len(lengths)) // 2
        compressed, pairs = _replace_pairs(
            sequence, len(lengths), min(max_rules, _NO_RULE)
        )
        gain = 1 - len(compressed) / len(sequence)
        sequence = compressed
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])

    stored_type = _symbol_type(len(lengths))
    sections = [
        terminals.astype("<u4"),
        lengths[len(terminals) :].astype("<u4"),
        arrays.lengths_to_offsets(lengths.take(sequence))[:-1:MARK_INTERVAL].astype(
            "<u8"
        ),
        rules.astype(stored_type),
        sequence.astype(stored_type),
    ]
    header = _HEADER.pack(MAGIC, len(terminals), len(rules), len(sequence))
    return header + b"".join(section.tobytes() for section in sections)


class GrammarFile:
    """Random-access reader for the shard at ``offset``. Sequence symbols are read on demand."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        file.seek(offset)
        magic, terminal_count, rule_count, symbol_count = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError("This is not a file of Re-Pair compressed token ids.")

        def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self._symbol_type = _symbol_type(terminal_count + rule_count)
        self._terminals = read_array("<u4", terminal_count)
        self._lengths = np.concatenate(
            [np.ones(terminal_count, int), read_array("<u4", rule_count)]
        )
        self._marks = read_array("<u8", -(-symbol_count // MARK_INTERVAL)).astype(
            np.int64
        )
        self._left, self._right = (
            read_array(self._symbol_type, 2 * rule_count).reshape(-1, 2).T.copy()
        )
        self._file = file
        self._sequence_start = file.tell()
        self._end = self._sequence_start + symbol_count * self._symbol_type.itemsize

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in the range ``[start, stop)``."""
        ids = np.empty(stop - start, np.uint32)
        if start == stop:
            return ids
        first, last = np.searchsorted(self._marks, [start + 1, stop]) - [1, 0]
        block_bytes = MARK_INTERVAL * self._symbol_type.itemsize
        offset = self._sequence_start + max(first, 0) * block_bytes
        content = self._file.read_at(
            min((last - first) * block_bytes, self._end - offset), offset
        )
        symbols = np.frombuffer(content, self._symbol_type)
        bounds = arrays.lengths_to_offsets(self._lengths.take(symbols)) + (
            self._marks[first] - start
        )
        if start < 0 or bounds[-1] < len(ids):
            raise IndexError(f"The shard has no ids from {start} to {stop}.")

        # Expanded lengths give each child symbol's position, so out-of-range ones can be skipped.
        positions = bounds[:-1]
        while symbols.size:
            in_range = (positions < len(ids)) & (
                positions + self._lengths.take(symbols) > 0
            )
            is_rule = symbols >= len(self._terminals)
            leaves = np.flatnonzero(in_range & ~is_rule)
            inner = np.flatnonzero(in_range & is_rule)
            ids[positions.take(leaves)] = self._terminals.take(symbols.take(leaves))
            rules = symbols.take(inner) - np.intp(len(self._terminals))
            positions = positions[inner]
            left = self._left.take(rules)
            right = self._right.take(rules)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return ids


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    bits = 8 * sequence.itemsize
    keys = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    pairs, counts = np.unique(keys, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    pairs = pairs[frequent[np.argsort(-counts[frequent], kind="stable")[:max_rules]]]

    ranks = _lookup_pair_ranks(pairs, keys)
    positions = _select_non_overlapping(ranks)
    is_rule = np.bincount(ranks[positions], minlength=len(pairs)) >= MIN_PAIR_COUNT
    positions = positions[is_rule.take(ranks[positions])]
    replaced = sequence.copy()
    replaced[positions] = (first_symbol - 1 + np.cumsum(is_rule)).take(ranks[positions])
    rules = np.stack([pairs[is_rule] >> bits, pairs[is_rule]], axis=1).astype(
        sequence.dtype
    )
    return np.delete(replaced, positions + 1), rules


def _lookup_pair_ranks(pairs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's index in ``pairs``. On a hash collision, the rarer pair is deferred."""
    bits = 8 * keys.itemsize
    multiplier = keys.dtype.type(arrays.HASH_BASE >> (64 - bits))
    table = np.full(2**_LOOKUP_BITS, _NO_RULE, np.uint16)
    ranks = np.arange(len(pairs), dtype=np.uint16)
    np.minimum.at(table, pairs * multiplier >> (bits - _LOOKUP_BITS), ranks)
    ranks = table[keys * multiplier >> (bits - _LOOKUP_BITS)]
    return np.where(np.resize(pairs, _NO_RULE + 1).take(ranks) == keys, ranks, _NO_RULE)


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Select non-overlapping pair positions, preferring lower ranks and then even positions."""
    priority = np.full(len(ranks) + 2, 2 * _NO_RULE, np.int32)
    priority[1:-1] = 2 * ranks.astype(np.int32)
    priority[2:-1:2] += 1
    curr = priority[1:-1]
    is_selected = np.zeros(len(priority), bool)
    # The second pass selects pairs that were blocked only by a pair that was itself rejected.
    for _ in range(2):
        is_selected[1:-1] |= (
            (curr < priority[:-2]) & (curr < priority[2:]) & (curr < 2 * _NO_RULE)
        )
        np.maximum(
            curr,
            (is_selected[:-2] | is_selected[2:]) * np.int32(2 * _NO_RULE),
            out=curr,
        )
    return np.flatnonzero(is_selected[1:-1])


def _symbol_type(symbol_count: int) -> np.dtype:
    return np.dtype("<u2" if symbol_count <= 2**16 else "<u4")
