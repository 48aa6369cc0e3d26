"""Array helpers for the work inside tasks."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd and without a bit pattern (2**64 over the golden ratio), as polynomial hashes need it.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of rows, as floats. An empty run sums to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    if filled.size:
        totals[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return totals


def slice_by_size(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``max_total`` by their last item at most."""
    block = lengths_to_offsets(sizes)[:-1] // max_total
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets of the strings. Null is empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flat_bytes``, in characters."""
    data, _ = flat_bytes(values)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(
        pc.fill_null(pc.utf8_length(values), 0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``flat_bytes``. Offsets count elements of ``data``."""
    offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """One list for each run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Texts as runs of words. Costly work is done on the ``distinct`` words, which are far fewer.

    Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The runs of characters other than ASCII white space."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """The non-empty strings of each list."""
        words = lists.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(filled)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ]
        return cls._encoded(words.filter(filled), offsets)

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, cut_after: np.ndarray
    ) -> "Words":
        """The pieces of ``flat_bytes``, given for each byte but the last whether one ends there."""
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = cut_after
        is_bound[offsets] = True
        bounds = np.flatnonzero(is_bound)
        return cls._encoded(
            binary_array(data, bounds), np.searchsorted(bounds, offsets)
        )

    @classmethod
    def _encoded(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def sum(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value or row given for each distinct word."""
        return sum_runs(per_word.take(self.codes, axis=0), self.offsets)

    def join(self, per_word: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Chain the packed ``dtype`` values of each text's words. Returns values and offsets."""
        data, offsets = flat_bytes(per_word.take(self.codes))
        return data.view(dtype), offsets[self.offsets] // np.dtype(dtype).itemsize


class StringIndex:
    """Finds strings among distinct ``values``, in time that hardly depends on how many those are.

    Arrow's ``index_in`` hashes all values anew on every call. Here their hashes are sorted once.
    No two of them are equal, and a hit is confirmed on the bytes, so every answer is exact.
    """

    def __init__(self, values: pa.BinaryArray):
        if pc.count_distinct(values).as_py() < len(values):
            raise ValueError("The values must be distinct and not null.")
        self._values = values
        for seed in itertools.count(1):
            self._seed = seed
            self._keys, self._places = np.unique(
                self._hashes(values), return_index=True
            )
            if len(self._keys) == len(values):
                break

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """The place of each string among the values, or -1."""
        found = np.full(len(strings), -1)
        if len(self._keys):
            # Probes in ascending order mostly hit memory that the one before has fetched.
            keys = self._hashes(strings)
            order = np.argsort(keys)
            slots = np.minimum(
                np.searchsorted(self._keys, keys[order]), len(self._keys) - 1
            )
            is_hit = self._keys[slots] == keys[order]
            rows = order[is_hit]
            places = self._places[slots[is_hit]]
            is_equal = pc.equal(strings.take(rows), self._values.take(places))
            found[rows] = np.where(is_equal.to_numpy(zero_copy_only=False), places, -1)
        return found

    def _hashes(self, strings: pa.BinaryArray) -> np.ndarray:
        data, offsets = flat_bytes(strings)
        places = expand_ranges(
            np.full(len(strings), self._seed << 32), np.diff(offsets)
        )
        terms = ((places << 8) | data).view(np.uint64)
        for _ in range(2):
            terms *= HASH_BASE
            terms ^= terms >> 29
        totals = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=totals[1:])
        return np.diff(totals[offsets])


class WordCache:
    """Remembers the bytes that ``compute`` gave for each word, in a bounded amount of memory.

    Frequent words turn up early. So a word keeps its hash slot, and a full memo takes no more.
    """

    SLOT_BITS = 22

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 2**25):
        self._compute = compute
        self._max_bytes = max_bytes
        self._weights = np.random.default_rng(0).integers(
            2**32, size=64, dtype=np.uint32
        )
        # Free slots point to entry 0, the empty word, which is never asked for.
        self._entry_in_slot = np.zeros(2**self.SLOT_BITS, np.int32)
        self._words = self._values = pa.array([b""])

    def __call__(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """The value of each of these distinct, non-empty words."""
        slots = self._slots(words)
        entries = self._entry_in_slot[slots]
        is_missing = pc.not_equal(self._words.take(entries), words)
        missing = pc.indices_nonzero(is_missing).to_numpy()
        if not missing.size:
            return self._values.take(entries)

        computed = self._compute(words.take(missing))
        if self._words.nbytes + self._values.nbytes < self._max_bytes:
            is_free = entries[missing] == 0
            added = missing[is_free]
            self._entry_in_slot[slots[added]] = len(self._words) + np.arange(len(added))
            self._words = pa.concat_arrays([self._words, words.take(added)])
            self._values = pa.concat_arrays([self._values, computed.filter(is_free)])
        return pc.replace_with_mask(self._values.take(entries), is_missing, computed)

    def _slots(self, words: pa.BinaryArray) -> np.ndarray:
        data, offsets = flat_bytes(words)
        places = expand_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        terms = data * self._weights.take(places & (len(self._weights) - 1))
        return np.add.reduceat(terms, offsets[:-1], dtype=np.uint32) >> (
            32 - self.SLOT_BITS
        )
