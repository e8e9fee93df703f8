"""Find and remove repeated byte strings in a corpus, grouping all occurrences of each repeat.

The corpus's suffix array is bucketed by anchor (see :mod:`decant.llm.spans`). Here a window's anchor is its
minimizer, the substring with the smallest hash. Suffixes that share ``min_length`` bytes share an anchor, so
each LCP interval falls in one bucket. Only anchors that occur more than once get a bucket, and identical pieces
are deduplicated first. Tasks build each bucket's enhanced suffix array and scan it for maximal
repeats (:mod:`decant.llm.suffix_array`).

An anchor is *skewed* if it has too many distinct pieces for one task, such as a common line in many contexts.
Its pieces are split into strips of a few windows, each anchored on the bytes those windows have in common. Any
that are still skewed are split into single windows, leaving one distinct window per bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from decant.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliding_extreme,
)
from decant.llm.documents import select_texts_with_id, deduplicate_by_id
from decant.llm.spans import (
    Spans,
    split_by_anchor,
    rewrite_documents,
    group_spans_by_document,
    remove_spans,
)
from decant.llm.suffix_array import Repeats, find_repeats
from decant.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    slice_by_size,
    iter_text_chunks,
)
from decant.storage.scratch import ScratchSpace, scratch_tables

# Batch sizes: the number of windows hashed at a time, and the approximate number of pieces per suffix array.
_SEGMENT_WINDOWS = 1 << 15
_PIECES_PER_ARRAY = 400

# The low bits of a substring's sort key store its position, so ties resolve to the leftmost occurrence.
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SHORTEST, _LONGEST = 8, 1000

_PIECE_KEY = ["anchor", "content"]


class _Level(NamedTuple):
    """One split level: all pieces in ``copies``, distinct ones with their bytes in ``crowded`` if skewed, else ``roomy``."""

    copies: DataFrame
    roomy: DataFrame
    crowded: DataFrame


def find_maximal_repeats(
    documents: DataFrame,
    min_length: int = 100,
    bucket_pieces: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``repeat_id, length, doc_id, start`` for each occurrence of a repeat of at least ``min_length`` bytes.

    A repeat is extended until its occurrences differ or a piece ends, so a long repeat is reported as a chain
    of overlapping groups shorter than ``2 * min_length`` bytes. Anchors with more than ``bucket_pieces``
    distinct pieces produce shorter repeats. Any two identical windows appear at the same offset in occurrences
    of one group. Nulls and duplicate IDs are handled as in :func:`remove_repeated_bytes`.
    """

    def list_occurrences(pieces: pa.RecordBatch, repeats: Repeats) -> Columns:
        strings = pieces["bytes"].to_pylist()
        group_offsets = run_offsets(repeats.repeat)
        starts = (
            lengths_to_offsets(list(map(len, strings)))[repeats.string] + repeats.offset
        )[group_offsets[:-1]]
        hashes = hash_slices(
            b"".join(strings), starts, starts + repeats.length[group_offsets[:-1]]
        )
        keys = {name: pieces[name].take(repeats.string) for name in _PIECE_KEY}
        repeat_ids = np.repeat(hashes, np.diff(group_offsets))
        return keys | {
            "repeat_id": repeat_ids,
            "offset": repeats.offset,
            "length": repeats.length,
        }

    texts = select_texts_with_id(
        deduplicate_by_id(documents, doc_id, text), doc_id, text
    )
    with scratch_tables(documents.sparkSession) as scratch:
        levels = list(_iter_levels(texts, min_length, bucket_pieces, scratch))
        piece_repeats = scratch.store(
            _scan_buckets(levels, min_length, list_occurrences, "repeat_id long")
        )
        for level in reversed(levels[1:]):
            parent_exprs = (
                "parent_anchor",
                "parent_content",
                "parent_offset + offset",
                "length",
                "repeat_id",
            )
            piece_repeats = piece_repeats.union(
                level.copies.join(piece_repeats, _PIECE_KEY).selectExpr(*parent_exprs)
            )
        occurrences = levels[0].copies.join(piece_repeats, _PIECE_KEY)
        return scratch.keep(
            occurrences.selectExpr(
                "repeat_id", "length", "doc_id", "bigint(start + offset) AS start"
            )
        )


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    bucket_pieces: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence, by ID and start, of each repeat from :func:`find_maximal_repeats`.

    This removes every substring of ``min_length`` bytes that also starts earlier, including overlaps. Returns the
    non-text input columns plus ``kept_bytes``, ``n_bytes``, ``n_removed`` and the ``removed`` spans. A span may
    split a multibyte character, so the output is binary. ``bucket_pieces`` does not affect the result.

    Null text is treated as empty, and matches never cross document boundaries. For duplicate IDs, the row whose
    text sorts last is kept. Rows with a null ID are not compared. Output columns overwrite input columns of the
    same name. Empty input returns no rows.
    """
    documents = deduplicate_by_id(documents, doc_id, text)
    texts = select_texts_with_id(documents, doc_id, text)
    with scratch_tables(documents.sparkSession) as scratch:
        levels = list(_iter_levels(texts, min_length, bucket_pieces, scratch))
        piece_spans = _scan_buckets(
            levels,
            min_length,
            _find_duplicate_spans,
            "first_doc long, first_start int, in_first boolean",
        )
        for level in levels:
            # The first copy of a skewed piece is checked at the next level; all other copies are full duplicates.
            full_span_exprs = (
                *_PIECE_KEY,
                "0",
                "length(bytes)",
                "first_doc",
                "first_start",
                "false",
            )
            piece_spans = piece_spans.union(
                level.crowded.filter("copies > 1").selectExpr(*full_span_exprs)
            )
        piece_spans = scratch.store(piece_spans)
        copies = reduce(
            DataFrame.union,
            (level.copies.select(*_PIECE_KEY, "doc_id", "start") for level in levels),
        )
        first_copy_spans = piece_spans.filter("in_first").withColumnsRenamed(
            {"first_doc": "doc_id", "first_start": "start"}
        )
        other_copy_spans = copies.join(
            piece_spans.filter("NOT in_first"), _PIECE_KEY
        ).filter("doc_id != first_doc OR start != first_start")
        span_exprs = (
            "doc_id",
            "start + offset AS start",
            "start + offset + length AS end",
        )
        spans = scratch.keep(
            group_spans_by_document(
                first_copy_spans.selectExpr(*span_exprs).union(
                    other_copy_spans.selectExpr(*span_exprs)
                )
            )
        )
    return rewrite_documents(
        documents,
        spans,
        doc_id,
        text,
        _remove_byte_spans,
        "kept_bytes binary, n_bytes long, n_removed long",
    )


def _iter_levels(
    texts: DataFrame, window: int, bucket_pieces: int, scratch: ScratchSpace
) -> Iterator[_Level]:
    """Yield the initial pieces, then progressively finer splits of skewed buckets until none remain."""
    copies, distinct = _find_pieces_with_shared_anchors(texts, window, scratch)
    for strip_windows in (math.isqrt(window - _anchor_bytes(window) + 1), 1):
        skewed_anchors = scratch.store(
            distinct.groupBy("anchor").count().filter(col("count") > bucket_pieces)
        )
        if skewed_anchors.isEmpty():
            break
        skewed_pieces = scratch.store(
            distinct.join(skewed_anchors, "anchor", "left_semi")
        )
        yield _Level(
            copies, distinct.join(skewed_anchors, "anchor", "left_anti"), skewed_pieces
        )
        copies = scratch.store(_split_into_strips(skewed_pieces, window, strip_windows))
        first_occurrence = F.min(
            expr("(doc_id AS first_doc, start AS first_start, bytes)")
        ).alias("first")
        merged = copies.groupBy(*_PIECE_KEY).agg(
            F.sum("copies").alias("copies"), first_occurrence
        )
        distinct = scratch.store(merged.select(*_PIECE_KEY, "copies", "first.*"))
    yield _Level(copies, distinct, distinct.limit(0))


def _find_pieces_with_shared_anchors(
    texts: DataFrame, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return all pieces that share an anchor, and the distinct ones with their bytes, first position and count."""
    if not _SHORTEST <= window <= _LONGEST:
        raise ValueError(
            f"The least length of a repeat must be from {_SHORTEST} to {_LONGEST} bytes."
        )

    def split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            yield from _split_by_minimizer(
                chunk["doc_id"].to_pylist(), chunk_texts, window
            )

    with scratch_tables(texts.sparkSession) as inner_scratch:
        pieces = inner_scratch.store(
            map_batches(
                texts,
                split_into_pieces,
                "doc_id long, start int, size int, anchor long, content long",
            )
        )
        shared_anchors = inner_scratch.store(
            pieces.groupBy("anchor").count().filter("count > 1")
        )
        copies = scratch.store(pieces.join(shared_anchors, "anchor", "left_semi"))

    distinct = copies.groupBy(*_PIECE_KEY, "size").agg(
        F.min(struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")
    )
    pieces_by_doc = distinct.groupBy(col("first.doc_id").alias("doc_id")).agg(
        collect_list(struct(*_PIECE_KEY, "copies", "first.start", "size")).alias(
            "pieces"
        )
    )

    def extract_bytes(chunk: pa.RecordBatch, chunk_texts: list[bytes]) -> Columns:
        flat_pieces = chunk["pieces"].flatten()
        text_idx = chunk["pieces"].value_parent_indices()
        bounds = zip(
            text_idx.to_numpy().tolist(),
            *(
                flat_pieces.field(name).to_numpy().tolist()
                for name in ("start", "size")
            ),
        )
        return {name: flat_pieces.field(name) for name in (*_PIECE_KEY, "copies")} | {
            "first_doc": chunk["doc_id"].take(text_idx),
            "first_start": flat_pieces.field("start"),
            "bytes": [
                chunk_texts[i][start : start + size] for i, start, size in bounds
            ],
        }

    schema = "anchor long, content long, copies long, first_doc long, first_start int, bytes binary"
    return copies, scratch.store(
        map_texts(texts.join(pieces_by_doc, "doc_id"), extract_bytes, schema)
    )


def _split_by_minimizer(
    doc_ids: list[int], texts: list[bytes], window: int
) -> Iterator[Columns]:
    """Split texts wherever the minimizer position changes, so that no piece contains the same window twice."""
    segments = [
        (doc_id, start, text[start : start + _SEGMENT_WINDOWS + window - 1])
        for doc_id, text in zip(doc_ids, texts)
        for start in range(0, len(text) - window + 1, _SEGMENT_WINDOWS)
    ]
    anchor_bytes = _anchor_bytes(window)
    for batch_slice in slice_by_size(
        np.array([len(segment) for *_, segment in segments]), _SEGMENT_WINDOWS
    ):
        segment_doc_ids, segment_starts, segment_texts = zip(*segments[batch_slice])
        data = b"".join(segment_texts)
        offsets = lengths_to_offsets(list(map(len, segment_texts)))
        hashes = _hash_substrings(data, anchor_bytes)
        keys = hashes & ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        minimizers = sliding_extreme(np.minimum, keys, window - anchor_bytes + 1)
        segment, starts, ends = split_by_anchor(minimizers, offsets, window)
        yield {
            "doc_id": np.array(segment_doc_ids)[segment],
            "start": starts + (np.array(segment_starts) - offsets[:-1])[segment],
            "size": ends - starts,
            "anchor": hashes[minimizers[starts] & _POSITION_MASK].view(np.int64),
            "content": hash_slices(data, starts, ends),
        }


def _split_into_strips(pieces: DataFrame, window: int, width: int) -> DataFrame:
    """Split pieces every ``width`` windows, aligned to the anchor so identical windows get the same strip anchor."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            strings = batch["bytes"].to_pylist()
            anchors = batch["anchor"].to_numpy()
            data, offsets = b"".join(strings), lengths_to_offsets(
                list(map(len, strings))
            )
            padding = np.zeros(len(strings), np.int64)
            window_counts = np.diff(offsets) - window + 1
            if width > 1:
                hashes = _hash_substrings(data, _anchor_bytes(window)).view(np.int64)
                anchor_positions = np.flatnonzero(
                    hashes == np.repeat(anchors, np.diff(offsets))[: len(hashes)]
                )
                padding = (
                    offsets[:-1]
                    - anchor_positions[np.searchsorted(anchor_positions, offsets[:-1])]
                ) % width
            strip_counts = -(-(padding + window_counts) // width)
            piece_idx = parent_indices(strip_counts)
            aligned_starts, base = (
                concat_ranges(0, strip_counts) * width - padding[piece_idx],
                offsets[piece_idx],
            )
            starts, ends = (
                np.maximum(aligned_starts, 0),
                np.minimum(aligned_starts + width, window_counts[piece_idx])
                + window
                - 1,
            )
            yield {
                "anchor": anchors[piece_idx]
                ^ hash_slices(
                    data,
                    base + aligned_starts + width - 1,
                    base + aligned_starts + window,
                ),
                "content": hash_slices(data, base + starts, base + ends),
                "doc_id": batch["first_doc"].take(piece_idx),
                "start": batch["first_start"].to_numpy()[piece_idx] + starts,
                "copies": batch["copies"].take(piece_idx),
                "bytes": [
                    data[start:end]
                    for start, end in zip(
                        (base + starts).tolist(), (base + ends).tolist()
                    )
                ],
                "parent_anchor": anchors[piece_idx],
                "parent_content": batch["content"].take(piece_idx),
                "parent_offset": starts,
            }

    strip_schema = (
        "anchor long, content long, doc_id long, start int, copies long, bytes binary"
    )
    return map_batches(
        pieces,
        split_batches,
        f"{strip_schema}, parent_anchor long, parent_content long, parent_offset int",
    )


def _anchor_bytes(window: int) -> int:
    return 8 * max(1, window // 24)


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes. ``size`` must be a multiple of eight."""
    block_hashes = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    )
    block_hashes ^= block_hashes >> 32
    count = len(data) - size + 1
    hashes = block_hashes[:count] * GOLDEN_RATIO_64
    for shift in range(8, size, 8):
        hashes += block_hashes[shift : shift + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _scan_buckets(
    levels: list[_Level],
    window: int,
    build_output: Callable[[pa.RecordBatch, Repeats], Columns],
    extra_schema: str,
) -> DataFrame:
    """Find the repeats in each bucket and pass them to ``build_output``, with pieces sorted by first occurrence."""

    def scan(pieces: pa.RecordBatch, bucket_offsets: np.ndarray) -> Iterator[Columns]:
        for batch_slice in slice_by_size(np.diff(bucket_offsets), _PIECES_PER_ARRAY):
            offsets = bucket_offsets[batch_slice.start : batch_slice.stop + 1]
            batch = pieces[offsets[0] : offsets[-1]]
            has_copies = batch["copies"].to_numpy() > 1
            yield build_output(
                batch,
                find_repeats(
                    batch["bytes"].to_pylist(), offsets - offsets[0], has_copies, window
                ),
            )

    schema = f"anchor long, content long, offset int, length int, {extra_schema}"
    non_skewed_pieces = reduce(DataFrame.unionByName, (level.roomy for level in levels))
    return map_groups(
        non_skewed_pieces, ["anchor"], ["first_doc", "first_start"], scan, schema
    )


def _find_duplicate_spans(pieces: pa.RecordBatch, repeats: Repeats) -> Columns:
    """Return the spans of each piece that repeat earlier text, separately for its first copy and its other copies.

    Pieces of a document do not interleave, so a repeat's first occurrence is the one in its earliest piece.
    """
    group_offsets = run_offsets(repeats.repeat)
    earliest_piece = np.repeat(
        np.minimum.reduceat(repeats.string, group_offsets[:-1]), np.diff(group_offsets)
    )
    first_copy_idx = np.flatnonzero(repeats.string > earliest_piece)
    other_copy_idx = np.flatnonzero(pieces["copies"].to_numpy()[repeats.string] > 1)
    duplicate_idx = np.concatenate([first_copy_idx, other_copy_idx])
    starts = (
        np.concatenate(
            [2 * repeats.string[first_copy_idx] + 1, 2 * repeats.string[other_copy_idx]]
        )
        << 32
    )
    starts += repeats.offset[duplicate_idx]
    starts, ends = merge_spans(starts, starts + repeats.length[duplicate_idx])
    keys = {
        name: pieces[name].take(starts >> 33)
        for name in (*_PIECE_KEY, "first_doc", "first_start")
    }
    return keys | {
        "in_first": starts >> 32 & 1 == 1,
        "offset": starts & 0xFFFFFFFF,
        "length": ends - starts,
    }


def _remove_byte_spans(texts: list[bytes], spans: list[Spans]) -> Columns:
    kept_bytes = [
        remove_spans(text, *text_spans) for text, text_spans in zip(texts, spans)
    ]
    sizes = np.array(list(map(len, texts)))
    return {
        "kept_bytes": kept_bytes,
        "n_bytes": sizes,
        "n_removed": sizes - np.array(list(map(len, kept_bytes))),
    }
