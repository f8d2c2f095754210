"""Vectorised word-level operations on batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and return ``(words, offsets)``; text i is ``words[offsets[i]:offsets[i + 1]]``."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), np.append(0, np.cumsum(non_empty))[offsets]


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, used to make combined hashes order-sensitive."""
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(29))


def sliding_reduce(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``size`` values in log(size) passes; combined halves may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each n-gram of ``size`` words, indexed by its start position."""
    return mix_hashes(
        sliding_reduce(hashes, size, lambda left, right: mix_hashes(left) + right)
    )


def concat_lists_by_text(lists: pa.ListArray, text_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word lists into one list per text."""
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets[text_offsets] - offsets[0], lists.flatten())


class WordCache:
    """Cache the results of an expensive per-word function, up to ``max_bytes``.

    The newest entries are evicted first, because words seen early tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        uncached_words = encoded.dictionary.filter(is_miss)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        result = self._values.take(cache_indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            retained_count = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:retained_count],
                self._values[:retained_count],
            )
        return result
