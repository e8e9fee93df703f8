"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Sequence

import numpy as np

from decant.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Masks that keep the first 0, 1, ..., 8 bytes of a little-endian 64-bit value.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries in a buffer of concatenated UTF-8 texts. Words are delimited by ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains
    ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = False) -> None:
        """Split ``texts`` into words. ``lower`` lowercases ASCII letters only."""
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.codes = np.frombuffer(self.data, np.uint8)
        is_space = (self.codes == 32) | (self.codes - 9 < 5)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        offset = 8 * concat_ranges(1, tail_block_counts)
        tail = blocks[self.starts[word_idx] + offset] & _PREFIX_BYTE_MASKS.take(
            lengths[word_idx] - offset, mode="clip"
        )
        np.add.at(
            hashes, word_idx, mix64(tail + offset.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash for every ``n`` consecutive words."""
    num_ngrams = max(0, len(word_hashes) - n + 1)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[shift : shift + num_ngrams]
    return ngram_hashes
