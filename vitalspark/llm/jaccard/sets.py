"""Shingle sets as sorted arrays of 64-bit hashes, and an index for computing their overlaps."""

from collections.abc import Sequence

import numpy as np
import xxhash

from vitalspark.llm.arrow import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text.

    A text with fewer than ``shingle_words`` words yields one shingle; a blank text yields none.
    On bytes, ``lower`` only affects A to Z and ``split`` only splits on ASCII whitespace.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


class SetOverlapIndex:
    """Inverted index for computing the overlap between a query set and many indexed sets.

    Each set is stored as its symmetric difference from the shingles found in most sets. This delta
    encoding preserves all pairwise differences and keeps posting lists short for near-duplicates,
    which would otherwise produce many postings.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        unique_shingles, frequencies = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        self._majority = unique_shingles[2 * frequencies > len(shingle_sets)]
        deltas = [self._deviation(shingles) for shingles in shingle_sets]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._deviation_sizes = np.array([len(delta) for delta in deltas])
        postings = np.concatenate(deltas)
        order = np.argsort(postings)
        self._postings = postings[order]
        self._owners = np.repeat(np.arange(len(shingle_sets)), self._deviation_sizes)[
            order
        ]

    def overlaps(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``shingles`` with each indexed set."""
        delta = self._deviation(shingles)
        starts = self._postings.searchsorted(delta)
        lengths = self._postings.searchsorted(delta, "right") - starts
        delta_overlap = np.bincount(
            self._owners[concat_ranges(starts, lengths)], minlength=len(self._sizes)
        )
        symmetric_diff = len(delta) + self._deviation_sizes - 2 * delta_overlap
        intersection = (len(shingles) + self._sizes - symmetric_diff) // 2
        return intersection, intersection + symmetric_diff

    def _deviation(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._majority, assume_unique=True)
