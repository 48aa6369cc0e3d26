"""Anchor selection using difference covers, and rolling hashes of word n-grams.

A difference cover modulo ``period`` is a set of residues whose differences give every residue. For
any two positions of a passage, some offset below ``period`` therefore maps both to residues in the
cover (Burkhardt and Kärkkäinen, 2003). The n-grams that start at these positions are anchors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rostersift.llm import arrays
from rostersift.llm.arrays import HASH_BASE, Words

# Perfect difference sets (Singer, 1938), keyed by period. Each is a minimum-size cover.
PERFECT_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter n-grams repeat by chance, and extending those false positives wastes work.
MIN_ANCHOR_WORDS = 8


@dataclass(frozen=True)
class Cover:
    """The sparsest cover such that any two equal windows of ``window_words`` share an anchor."""

    window_words: int

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1.")

    @property
    def period(self) -> int:
        """The longest period for which an anchor fits in a window at every offset."""
        max_period = max(self.window_words - MIN_ANCHOR_WORDS + 1, 1)
        return max(period for period in PERFECT_COVERS if period <= max_period)

    @property
    def anchor_words(self) -> int:
        """The anchor length in words."""
        return self.window_words - self.period + 1

    def is_anchor(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the word ``positions`` at which an anchor starts."""
        return np.isin(np.arange(self.period), PERFECT_COVERS[self.period])[
            positions % self.period
        ]


class HashedWords:
    """Concatenated words of a batch of texts, with constant-time 64-bit hashing of any n-gram."""

    def __init__(self, texts: pa.Array):
        words = Words.split(texts)
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        n_words = len(words.codes)
        self.offsets = words.offsets
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            hashes[words.codes] * np.full(n_words, HASH_BASE).cumprod(),
            out=self._sums[1:],
        )
        inverse = np.uint64(pow(int(HASH_BASE), -1, 2**64))
        self._inverse_powers = np.full(n_words + 1, inverse).cumprod()

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the position-independent polynomial hash of each n-gram."""
        sums = self._sums[stops] - self._sums[starts]
        return (sums * self._inverse_powers[starts]).view(np.int64)

    def starts(
        self, ngram_words: int, min_text_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and position, skipping texts under ``min_text_words``."""
        sizes = np.diff(self.offsets)
        counts = np.where(sizes >= min_text_words, sizes - ngram_words + 1, 0)
        text_indices = np.repeat(np.arange(len(sizes)), counts)
        return text_indices, arrays.expand_ranges(np.zeros_like(counts), counts)
