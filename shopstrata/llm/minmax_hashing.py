"""Shingling, min-max hash signatures and exact Jaccard comparison for small blocks of sets.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum under each permutation. Each matches between two sets with probability equal to their
Jaccard similarity, so a signature needs half as many permutations as MinHash. The minimum and maximum
are distinct whenever the union has more than one element, which also slightly reduces the variance.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.words import ngram_hashes, mix_hashes, split_words, word_hashes

_SHINGLE_BATCH_SIZE = 1024
_MAX_PERMUTATIONS_PER_BAND = 8


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    A pair exactly at ``threshold`` shares no band with probability at most ``miss_rate``. This
    false negative rate drops sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if not self.permutations_per_band:
            raise ValueError("this threshold needs more bands to keep the miss rate")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding cannot exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def permutations_per_band(self) -> int:
        """The largest (most selective) band width that satisfies ``miss_rate``."""
        widths = range(1, _MAX_PERMUTATIONS_PER_BAND + 1)
        return sum(
            (1 - self.threshold ** (2 * width)) ** self.bands <= self.miss_rate
            for width in widths
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers. Multiplying by an odd number permutes the 32-bit integers."""
        shape = (self.bands * self.permutations_per_band, 1)
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(words)
        shingles = ngram_hashes(hashes, self.shingle_words)

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return ngram_hashes(hashes[start:end], end - start)
            sorted_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
            return sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]

        return [
            get_distinct_shingles(start, end)
            for start, end in pairwise(offsets.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum and maximum per permutation, with shape (sets, permutations, 2)."""
        min_hashes = np.full((len(sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for shingles, min_row, max_row in zip(sets, min_hashes, max_hashes):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = self._multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(min_row, permuted.min(axis=1), out=min_row)
                np.maximum(max_row, permuted.max(axis=1), out=max_row)
        return np.stack([min_hashes, max_hashes], axis=2)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Hash each signature band to an LSH bucket key. The result has shape (sets, bands)."""
        banded_signatures = (
            self.signatures(sets).view(np.uint64).reshape(len(sets), self.bands, -1)
        )
        keys = mix_hashes(np.arange(self.bands, dtype=np.uint64))
        for permutation in range(self.permutations_per_band):
            keys = mix_hashes(keys + banded_signatures[:, :, permutation])
        return keys.view(np.int64)

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of pairs whose exact Jaccard similarity meets the threshold.

        All sets must be non-empty.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets, sizes)
        return (
            overlaps * self.ratio.denominator
            >= (sizes[:, None] + sizes - overlaps) * self.ratio.numerator
        )


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying column chunks of the incidence matrix.

    Shingles that appear in only one set, or in every set, do not need a column in the matrix.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    counts = np.diff(np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1], True]))
    in_matrix = (counts > 1) & (counts < len(sets))
    rows = set_ids[np.repeat(in_matrix, counts)]
    columns = np.repeat(np.arange(in_matrix.sum()), counts[in_matrix])

    overlaps = np.full((len(sets), len(sets)), (counts == len(sets)).sum())
    for first_column in range(0, in_matrix.sum(), _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _SHINGLE_BATCH_SIZE]
        )
        chunk = np.zeros((len(sets), columns[end - 1] - first_column + 1), np.float32)
        chunk[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (chunk @ chunk.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
