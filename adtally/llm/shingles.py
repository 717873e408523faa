"""Word shingle sets, stored as sorted 64-bit hashes, and their min-max hash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from adtally.llm.words import Words


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as a ragged array.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(texts)
    shingles, offsets, is_first = _sorted_shingles(
        words.hashes(), words.offsets, shingle_size
    )
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def multiset_min_hash(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return one MinHash per row, treating repeated shingles as separate elements. Empty rows hash to 0."""
    shingles, offsets, is_first = _sorted_shingles(word_hashes, offsets, shingle_size)
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence_hashes = mix64(
        shingles + positions - np.maximum.accumulate(positions * is_first)
    )
    non_empty = offsets[:-1] < offsets[1:]
    min_hashes = np.zeros(len(non_empty), np.int64)
    min_hashes[non_empty] = np.minimum.reduceat(
        occurrence_hashes.view(np.int64), offsets[:-1][non_empty]
    )
    return min_hashes


def _sorted_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted shingle hashes as a ragged array, plus a mask of first occurrences within each row."""
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text still forms one complete shingle.
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    rolling_hashes = padded.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes[:-shift] += padded[shift:]

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles, offsets, is_first


def compute_fingerprints(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fingerprint of each shingle set as two 64-bit halves."""
    return row_sums(shingles, offsets).view(np.int64), row_sums(
        mix64(shingles), offsets
    ).view(np.int64)


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing (Ji et al., 2013), which keeps the minimum and maximum element under each permutation.

    Each matches between two sets with probability equal to their Jaccard similarity, so a signature needs half as many
    permutations as MinHash. The two are sampled without replacement, which slightly lowers the estimate's variance.
    With the defaults, the probability that two sets share no band is 2.3e-6 at similarity 0.75 and 5e-9 at 0.8.
    """

    bands: int = 48
    band_width: int = 5
    seed: int = 0

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set: all minima, then all maxima. Empty sets get a row of zeros."""
        n_permutations = -(-self.bands * self.band_width // 2)
        multipliers, shifts = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, n_permutations), dtype=np.uint32
        )
        non_empty = offsets[:-1] < offsets[1:]
        elements = shingles.astype(np.uint32)
        starts = offsets[:-1][non_empty]
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        permuted = np.empty_like(elements)
        for i, (multiplier, shift) in enumerate(zip(multipliers | 1, shifts)):
            np.multiply(elements, multiplier, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        signatures = np.zeros((len(non_empty), 2 * n_permutations), np.uint32)
        signatures[non_empty] = extrema.reshape(2 * n_permutations, -1).T
        return signatures

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per set, each a 64-bit hash of a band's index and values."""
        signatures = self.signatures(shingles, offsets)[
            :, : self.bands * self.band_width
        ]
        banded = signatures.reshape(-1, self.bands, self.band_width)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for i in range(self.band_width):
            buckets = mix64(buckets + banded[:, :, i])
        return buckets.view(np.int64)
