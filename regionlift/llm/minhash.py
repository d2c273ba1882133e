"""Word shingling, MinHash LSH banding, and exact Jaccard similarity for blocks of shingle sets."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import xxhash

_SHINGLES_PER_CHUNK = 512
_COLUMNS_PER_CHUNK = 4096
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-6


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams, lowercased and split on whitespace.

    A text with fewer than `shingle_words` words, including an empty one, yields a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    shingles = np.ones(max(len(word_hashes) - shingle_words + 1, 1), np.uint64)
    for offset in range(min(shingle_words, len(word_hashes))):
        shingles = (
            shingles ^ (shingles >> 29) ^ word_hashes[offset : offset + len(shingles)]
        ) * _GOLDEN_RATIO
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def shingle_set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


class LshBanding:
    """The most selective LSH banding within `max_hashes` that finds a pair at `threshold` with probability `recall`."""

    def __init__(self, threshold: float, recall: float, max_hashes: int):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

        def count_required_bands(rows_per_band: int) -> int:
            return (
                1
                if threshold == 1
                else math.ceil(
                    math.log1p(-recall) / math.log1p(-(threshold**rows_per_band))
                )
            )

        self.rows = 1
        while (self.rows + 1) * count_required_bands(self.rows + 1) <= max_hashes:
            self.rows += 1
        self.bands = count_required_bands(self.rows)
        rng = np.random.default_rng(0)
        self._permutations = (
            rng.integers(2**32, size=self.bands * self.rows, dtype=np.uint32) | 1
        )
        self._mixers = (
            rng.integers(2**64, size=(self.bands, self.rows), dtype=np.uint64) | 1
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket hash per band of the set's MinHash signature."""
        high_bits = (shingles >> 32).astype(np.uint32)[:, None]
        chunk_starts = range(0, len(high_bits), _SHINGLES_PER_CHUNK)
        signature = np.min(
            [
                (high_bits[i : i + _SHINGLES_PER_CHUNK] * self._permutations).min(
                    axis=0
                )
                for i in chunk_starts
            ],
            axis=0,
        )
        return (
            (signature.reshape(self._mixers.shape) * self._mixers)
            .sum(axis=1)
            .view(np.int64)
        )


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of `sets[left[i]]` and `sets[right[i]]` for every i.

    All intersection sizes come from one product of binary matrices over the shingles found in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, np.diff(all_shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    (left_sets, left_rows), (right_sets, right_rows) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    overlaps = np.zeros((len(left_sets), len(right_sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left_sets] @ incidence[right_sets].T
    intersection_sizes = overlaps[left_rows, right_rows]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def find_consensus_cluster(
    sets: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the majority (consensus) shingles and a mask of sets so close to them that any two meet `threshold`.

    If two sets are missing m and m' of the c consensus shingles and have e and e' extra, their similarity is at least
    (c - m - m') / (c + e + e'). This meets the threshold t if each set satisfies m + t e <= (1 - t) c / 2.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    distinct, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(sets)
    consensus = distinct[is_majority]
    overlaps = np.add.reduceat(
        is_majority[inverse], np.cumsum(sizes) - sizes, dtype=np.int64
    )
    distances = len(consensus) - overlaps + threshold * (sizes - overlaps)
    return (
        consensus,
        distances + _ROUNDING_TOLERANCE <= (1 - threshold) * len(consensus) / 2,
    )
