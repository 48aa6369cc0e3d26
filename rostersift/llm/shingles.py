"""Word shingle sets, circulant MinHash signatures and exact intersection counts."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from rostersift.llm import arrays
from rostersift.llm.arrays import HASH_BASE, Words

# Size of the two permutations. Shingles are hashed into this range.
UNIVERSE_SIZE = 2**22

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and LSH banding parameters for near-duplicate detection.

    With the defaults, two sets exactly at the similarity threshold share no band with probability
    2.5e-7. Increase ``bands`` when lowering ``min_similarity_percent``.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 75
    bands: int = 40
    band_rows: int = 4
    seed: int = 0

    def is_similar[Counts](self, intersection_size: Counts, size_sum: Counts) -> Counts:
        """Check the Jaccard threshold using integer arithmetic on scalars, arrays or columns."""
        return 100 * intersection_size >= self.min_similarity_percent * (
            size_sum - intersection_size
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_words * len(texts), np.uint64)
    padded[arrays.expand_ranges(starts, counts)] = word_hashes[words.codes]
    hashes = padded
    for step in range(1, shingle_words):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 32)) * HASH_BASE + padded[step:]

    stops = starts + np.maximum(counts - shingle_words + 1, counts > 0)
    return [
        _deduplicate_sorted(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def compute_signature(shingles: np.ndarray, coordinates: int, seed: int) -> np.ndarray:
    """Compute a C-MinHash signature (Li and Li, 2022) using only two permutations.

    The first permutation shuffles the set. Coordinate k is the minimum of the second permutation,
    circularly shifted by k, over the shuffled set. Each shingle's values are therefore contiguous.
    """
    initial_permutation, shifts = _build_permutations(coordinates, seed)
    positions = initial_permutation[shingles % UNIVERSE_SIZE]
    signature = np.full(coordinates, UNIVERSE_SIZE, np.int32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


def compute_band_keys(sets: list[np.ndarray], settings: MinHashSettings) -> np.ndarray:
    """Compute an LSH key for each set and band by hashing the band's index and coordinates."""
    coordinates = settings.bands * settings.band_rows
    signatures = np.array(
        [compute_signature(shingles, coordinates, settings.seed) for shingles in sets],
        np.uint64,
    )
    keys = np.arange(settings.bands, dtype=np.uint64)
    for row in range(settings.band_rows):
        keys = keys * HASH_BASE + signatures[:, row :: settings.band_rows]
    return keys.view(np.int64)


def count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets via incidence matrix products."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_ids, columns = np.divmod(columns, _COLUMN_BATCH_SIZE)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[set_ids[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@functools.lru_cache(maxsize=1)
def _build_permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    initial_permutation = np.arange(UNIVERSE_SIZE, dtype=np.int32)
    circulant = np.arange(UNIVERSE_SIZE + coordinates - 1, dtype=np.int32)
    rng.shuffle(initial_permutation)
    rng.shuffle(circulant[:UNIVERSE_SIZE])
    circulant[UNIVERSE_SIZE:] = circulant[: coordinates - 1]
    return initial_permutation, sliding_window_view(circulant, coordinates)
