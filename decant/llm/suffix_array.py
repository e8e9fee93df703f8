"""Find maximal repeats in small buckets of strings using an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from decant.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


class Repeats(NamedTuple):
    """Occurrences of maximal repeats as parallel arrays: repeat ID, length, string index and offset in the string."""

    repeat: np.ndarray
    length: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def find_repeats(
    strings: Sequence[bytes],
    bucket_offsets: np.ndarray,
    has_duplicates: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find repeats of at least ``min_length`` bytes in each bucket that cannot be extended left or right.

    ``bucket_offsets`` marks the bucket boundaries in ``strings``. Repeats never extend past a string boundary,
    so a string flagged in ``has_duplicates`` is itself a maximal repeat, although it is listed only once.
    """
    string_lengths = np.array(list(map(len, strings)))
    bucket_ids = parent_indices(np.diff(bucket_offsets))
    # In a bucket with one distinct string, only the first suffix can be left-diverse.
    suffix_counts = np.where(
        np.diff(bucket_offsets)[bucket_ids] > 1, string_lengths - min_length + 1, 1
    )
    duplicate_ids = np.flatnonzero(has_duplicates)
    string_ids = np.concatenate([parent_indices(suffix_counts), duplicate_ids])
    offsets = np.concatenate(
        [concat_ranges(0, suffix_counts), np.zeros_like(duplicate_ids)]
    )

    padding = bytes(string_lengths.max() + 8)
    data = np.frombuffer(padding.join([b"", *strings, b""]), np.uint8)
    positions = (
        len(padding)
        + lengths_to_offsets(string_lengths + len(padding))[string_ids]
        + offsets
    )
    suffix_array, lcp = _build_suffix_array(
        data, positions, string_lengths[string_ids] - offsets, bucket_ids[string_ids]
    )
    lcp[lcp < min_length] = 0
    left_bytes = np.where(
        offsets > 0, data[positions - 1], -1 - np.arange(len(positions))
    )[suffix_array]

    # Prune top-level intervals whose suffixes all have the same preceding byte: they contain no maximal repeats.
    interval_ids = lengths_to_offsets(lcp == 0)
    is_left_diverse = np.zeros(interval_ids[-1] + 1, bool)
    is_left_diverse[
        interval_ids[1:][(lcp > 0) & (left_bytes[1:] != left_bytes[:-1])]
    ] = True
    candidates = np.flatnonzero(is_left_diverse[interval_ids])
    intervals = left_diverse_intervals(
        lcp[candidates[:-1]].tolist(), left_bytes[candidates].tolist()
    )

    repeat_lengths, starts, stops = np.array(list(intervals), np.int64).reshape(-1, 3).T
    repeat_ids = parent_indices(stops - starts)
    suffix_ids = suffix_array[candidates[concat_ranges(starts, stops - starts)]]
    is_original = suffix_ids < suffix_counts.sum()
    repeat_ids = repeat_ids[is_original]
    suffix_ids = suffix_ids[is_original]
    return Repeats(
        repeat_ids,
        repeat_lengths[repeat_ids],
        string_ids[suffix_ids],
        offsets[suffix_ids],
    )


def left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield ``(length, start, stop)`` for each maximal repeat.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i`` and ``i + 1``. Every interval's repeat
    is right-maximal; it is also left-maximal if its suffixes are preceded by different bytes. Each open interval
    on the stack tracks the byte that precedes all its suffixes, or None once they differ.
    """
    stack: list[list] = [[0, 0, None]]
    for i, (prefix_length, left_byte) in enumerate(zip([*lcp, 0], left_bytes)):
        start = i
        while prefix_length < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            if interval_left_byte != left_byte:
                left_byte = None
            if left_byte is None:
                yield length, start, i + 1
        if prefix_length > stack[-1][0]:
            stack.append([prefix_length, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = None


def _build_suffix_array(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, ordered by bucket, and its longest common prefix (LCP) array.

    Suffixes are short, so each is sorted as one fixed-width key: bucket ID, zero-padded bytes, then length.
    """
    keys = sliding_window_view(data, lengths.max() + 8)[positions - 4]
    keys[:, :4] = bucket_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    key_array = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    suffix_array = pc.sort_indices(key_array).to_numpy().astype(np.int64)
    keys = keys[suffix_array]
    lengths = lengths[suffix_array]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    return suffix_array, np.clip(
        mismatches.argmax(axis=1) - 4, 0, np.minimum(lengths[1:], lengths[:-1])
    )
