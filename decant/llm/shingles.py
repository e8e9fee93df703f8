"""Word shingle sets, MinHash signatures and exact Jaccard similarity checks."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from decant.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, concat_ranges
from decant.llm.words import Words, hash_ngrams

# The low byte of a signature value stores its permutation index, so the value alone is a posting list key.
COORDINATE_BITS = 0xFF


def compute_shingle_sets(
    texts: list[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``size`` words has one shingle, or none if it has no words.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    counts = np.where(
        words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1)
    )
    offsets = lengths_to_offsets(counts)
    shingles = hash_ngrams(np.append(hashes, np.zeros(size, np.uint64)), size)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        shingles[offsets[i]] = hash_ngrams(
            hashes[slice(*words.offsets[i : i + 2])], words.counts[i]
        )[0]
    shingles = mix64(shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one MinHash signature row per non-empty shingle set, using ``num_perm`` permutations."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    perm_idx = np.arange(num_perm, dtype=np.uint64)
    min_hashes = np.empty((num_perm, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, mix64((perm_idx + 1) * GOLDEN_RATIO_64) | 1):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    return np.ascontiguousarray(
        mix64(min_hashes.T) & ~np.uint64(COORDINATE_BITS) | perm_idx
    ).view(np.int64)


def required_matches(num_perm: int, threshold: float, miss_rate: float) -> int:
    """Return the highest match cutoff (minimum 1) whose false negative rate at ``threshold`` is within ``miss_rate``."""
    cdf = 0.0
    for matches in range(num_perm):
        cdf += (
            math.comb(num_perm, matches)
            * threshold**matches
            * (1 - threshold) ** (num_perm - matches)
        )
        if cdf > miss_rate:
            return max(1, matches)
    return num_perm


def unpack_shingle_sets(column: pa.BinaryArray) -> list[np.ndarray]:
    """Deserialize a binary column into arrays of shingle hashes."""
    return [np.frombuffer(shingles, np.uint64) for shingles in column.to_pylist()]


def isin_sorted(shingles: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Return a mask of the shingles found in ``sorted_set``, which must be sorted and non-empty."""
    return sorted_set.take(sorted_set.searchsorted(shingles), mode="clip") == shingles


def meets_jaccard_threshold(
    intersection: np.ndarray | int, union: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check ``intersection / union >= threshold`` using integer arithmetic, so exact ties pass."""
    return intersection * threshold.denominator >= union * threshold.numerator


def are_similar(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    """Check whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
    intersection = np.count_nonzero(isin_sorted(a, b))
    return meets_jaccard_threshold(
        intersection, len(a) + len(b) - intersection, threshold
    )
