"""Remove passages duplicated from an earlier document using recompression (Jeż, JACM 2016).

Each round replaces runs of identical symbols, and then selected pairs of symbols, with new symbols. A symbol's
ID is a hash of its components, and the ID alone determines whether it is the left or right side of a pair. IDs
are therefore globally consistent without a shared dictionary, and all rounds run in one stage with no shuffle.

Identical passages produce the same symbols except near their boundaries. Each symbol tracks the range of words
it depends on; if that range lies inside a window, every copy of the window contains the symbol. The longest
such symbol is the window's anchor (see :mod:`decant.llm.spans`), so no duplicate is missed. A piece that
matches the first piece with the same symbol is an exact duplicate; the remaining pieces are grouped by symbol
and compared window by window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    least,
    min_by,
    size,
    sqrt,
    struct,
)

from decant.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    hash_slices,
    list_lengths,
    mix64,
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
from decant.llm.tasks import Columns, map_groups, map_texts
from decant.llm.words import Words
from decant.storage.scratch import ScratchSpace, scratch_tables

_PAIRINGS_PER_ROUND = 3
_OUT_OF_BOUNDS = 1 << 30

# Symbols with more windows than this are split into multiple partitions for comparison.
_PART_WINDOWS = 8192

_WINDOW_FIELDS = ["content", "doc_id", "start"]
_WINDOWS_SCHEMA = (
    "symbol long, windows array<struct<content: long, doc_id: long, start: long>>"
)


class Symbols(NamedTuple):
    """A text encoded as symbols. Symbol ``i`` spans the words from ``offsets[i]`` to ``offsets[i + 1]``.

    Any text containing the words from ``needs_from[i]`` to ``needs_to[i]`` has the same symbol at that position.
    """

    names: np.ndarray
    offsets: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray


def remove_repeated_windows(
    documents: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Returns the non-text input columns plus ``kept_text`` (the remaining text), ``n_words``, ``n_removed`` and
    the ``removed`` word spans. Words are split on ASCII whitespace and compared without normalization; spacing
    in the remaining text is preserved. Windows are compared against the original input and are considered equal
    when both their symbol and their 64-bit fingerprint match.

    Null text is treated as empty, and texts shorter than the window are unchanged. Repeats within a document
    are ignored. For duplicate IDs, the row whose text sorts last is kept. Rows with a null ID are not compared.
    Output columns overwrite input columns of the same name. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    documents = deduplicate_by_id(documents, doc_id, text)
    texts = select_texts_with_id(documents, doc_id, text)
    with scratch_tables(documents.sparkSession) as scratch:
        pieces = _find_pieces_with_shared_symbols(texts, window, scratch)
        windows = scratch.store(
            _with_windows(pieces.filter("NOT is_copy"), texts, window)
        )
        repeated = _find_repeated_spans(windows, window, scratch)
        spans = scratch.keep(
            group_spans_by_document(
                repeated.union(pieces.filter("is_copy").select(repeated.columns))
            )
        )
    result = rewrite_documents(
        documents,
        spans,
        doc_id,
        text,
        _remove_word_spans,
        "kept_text binary, n_words long, n_removed long",
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


def recompress(word_hashes: np.ndarray, context: int) -> Iterator[Symbols]:
    """Yield the symbols at each step, starting with the words, while any depends on at most ``context`` words."""
    offsets = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(word_hashes, offsets, offsets[:-1], offsets[1:])
    step = 0
    while (symbols.needs_to - context <= symbols.needs_from).any():
        yield symbols
        symbols = (
            _compress_pairs(symbols, step)
            if step % (_PAIRINGS_PER_ROUND + 1)
            else _compress_runs(symbols)
        )
        step += 1


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor: the longest symbol determined by a half-window range inside it.

    An anchor packs the symbol's length into the top byte and its ID into the rest, so ties are broken by ID.
    """
    context = (window + 1) // 2
    best_anchors = np.zeros(len(word_hashes), np.uint64)
    for symbols in recompress(word_hashes, context):
        eligible = np.flatnonzero(symbols.needs_to - context <= symbols.needs_from)
        lengths = np.minimum(np.diff(symbols.offsets)[eligible], 255).astype(np.uint64)
        np.maximum.at(
            best_anchors,
            symbols.needs_from[eligible],
            lengths << 56 | symbols.names[eligible] >> 8,
        )
    return sliding_extreme(np.maximum, best_anchors, window - context + 1)[
        : max(0, len(word_hashes) - window + 1)
    ].view(np.int64)


def _compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each maximal run of identical symbols into one symbol. Maximality depends on both neighbours."""
    runs = run_offsets(symbols.names)
    symbol_ids = symbols.names[runs[:-1]]
    run_lengths = np.diff(runs).view(np.uint64)
    long_runs = np.flatnonzero(run_lengths > 1)
    symbol_ids[long_runs] = mix64(
        symbol_ids[long_runs] + run_lengths[long_runs] * GOLDEN_RATIO_64
    )
    needs_from, needs_to = _get_boundary_dependencies(symbols)
    return Symbols(
        symbol_ids, symbols.offsets[runs], needs_from[runs[:-1]], needs_to[runs[1:]]
    )


def _compress_pairs(symbols: Symbols, step: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol. One bit of the ID marks a symbol as left or right.

    The result for a left symbol depends on the next symbol, and for a right symbol on the previous one.
    """
    is_left = symbols.names & (1 << step % 64) != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = is_left[1:] | ~is_left[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    symbol_ids = symbols.names[starts]
    paired = np.flatnonzero(np.diff(boundaries) > 1)
    symbol_ids[paired] = mix64(
        symbol_ids[paired] * GOLDEN_RATIO_64 + symbols.names[starts[paired] + 1]
    )
    needs_from, needs_to = _get_boundary_dependencies(symbols)
    dependency_idx = starts + is_left[starts]
    return Symbols(
        symbol_ids,
        symbols.offsets[boundaries],
        needs_from[dependency_idx],
        needs_to[dependency_idx],
    )


def _get_boundary_dependencies(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range that the two symbols at each boundary depend on, with sentinels at the text's ends."""
    sentinel = np.array([_OUT_OF_BOUNDS], np.int32)
    return np.concatenate([-sentinel, symbols.needs_from]), np.concatenate(
        [symbols.needs_to, sentinel]
    )


def _find_pieces_with_shared_symbols(
    texts: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return pieces that either duplicate the first piece for their symbol or need window-level comparison."""

    def split_into_pieces(chunk: pa.RecordBatch, chunk_texts: list[bytes]) -> Columns:
        words = Words(chunk_texts)
        word_hashes = words.hashes()
        anchors = compute_window_anchors(word_hashes, window)
        text_idx, starts, ends = split_by_anchor(anchors, words.offsets, window)
        return {
            "doc_id": chunk["doc_id"].take(text_idx),
            "start": starts - words.offsets[text_idx],
            "end": ends - words.offsets[text_idx],
            "symbol": anchors[starts],
            "content": _hash_contents(word_hashes, starts, ends),
        }

    with scratch_tables(texts.sparkSession) as inner_scratch:
        pieces = inner_scratch.store(
            map_texts(
                texts,
                split_into_pieces,
                "doc_id long, start int, end int, symbol long, content long",
            )
        )
        symbol_stats = pieces.groupBy("symbol").agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            min_by("content", "doc_id").alias("first_content"),
            (F.min("content") < F.max("content")).alias("varies"),
        )
        shared_symbols = inner_scratch.store(
            symbol_stats.filter("first_doc < last_doc").drop("last_doc")
        )
        flagged = pieces.join(shared_symbols, "symbol").withColumn(
            "is_copy", expr("doc_id > first_doc AND content = first_content")
        )
        return scratch.store(
            flagged.filter("is_copy OR varies").select(
                "doc_id", "start", "end", "symbol", "is_copy"
            )
        )


def _with_windows(pieces: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return each piece's ``symbol`` with the fingerprints and positions of its ``windows``."""

    def extract_windows(chunk: pa.RecordBatch, chunk_texts: list[bytes]) -> Columns:
        words = Words(chunk_texts)
        starts, ends, symbols = (
            field.to_numpy() for field in chunk["pieces"].flatten().flatten()
        )
        counts = ends - starts - window + 1
        text_idx = np.repeat(parent_indices(list_lengths(chunk["pieces"])), counts)
        positions = concat_ranges(starts, counts)
        window_starts = words.offsets[text_idx] + positions
        fields = (
            _hash_contents(words.hashes(), window_starts, window_starts + window),
            chunk["doc_id"].take(text_idx),
            positions,
        )
        windows = pa.StructArray.from_arrays(fields, _WINDOW_FIELDS)
        return {
            "symbol": symbols,
            "windows": to_list_array(windows, lengths_to_offsets(counts)),
        }

    pieces_by_doc = pieces.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "symbol")).alias("pieces")
    )
    return map_texts(
        texts.join(pieces_by_doc, "doc_id"), extract_windows, _WINDOWS_SCHEMA
    )


def _hash_contents(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return hash_slices(
        word_hashes.tobytes(),
        starts * word_hashes.itemsize,
        ends * word_hashes.itemsize,
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id, start, end`` for each run of windows found with the same symbol in a lower-ID document.

    Skewed symbols are salted across partitions. The first occurrences in each partition are then repartitioned
    by content and compared again. With about √n partitions, a task holds O(√n) of a symbol's n windows.
    """

    def compare_partitions(df: DataFrame) -> DataFrame:
        schema = (
            f"{_WINDOWS_SCHEMA}, part long, parts long, doc_id long, start int, end int"
        )
        return map_groups(
            df,
            ["symbol", "part"],
            [],
            lambda batch, _: _compare_windows(batch, window),
            schema,
        )

    num_windows = F.sum(size("windows"))
    num_partitions = ceil(
        least(num_windows / _PART_WINDOWS, sqrt(num_windows) / 4)
    ).alias("parts")
    skewed_symbols = scratch.store(
        pieces.groupBy("symbol").agg(num_partitions).filter("parts > 1")
    )
    with_partition_counts = pieces.join(skewed_symbols, "symbol", "left").fillna(
        {"parts": 1}
    )
    first_pass = scratch.store(
        compare_partitions(
            with_partition_counts.withColumn(
                "part", expr("pmod(xxhash64(windows[0]), parts)")
            )
        )
    )
    second_pass = compare_partitions(
        first_pass.filter("symbol IS NOT NULL").select(
            "symbol", "windows", "part", "parts"
        )
    )
    return (
        first_pass.union(second_pass)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", "start", "end")
    )


def _compare_windows(pieces: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield confirmed duplicate spans, then lists of windows that still need a cross-partition comparison."""
    windows = pieces["windows"].flatten()
    piece_idx = parent_indices(list_lengths(pieces["windows"]))
    fingerprints, doc_ids, starts = (field.to_numpy() for field in windows.flatten())
    symbols = pieces["symbol"].to_numpy()[piece_idx]
    num_partitions = pieces["parts"].to_numpy()[piece_idx]
    order = np.lexsort((doc_ids, fingerprints, symbols))
    group_offsets = run_offsets(symbols[order], fingerprints[order])
    is_duplicate = doc_ids[order] > np.repeat(
        doc_ids[order[group_offsets[:-1]]], np.diff(group_offsets)
    )

    duplicates = np.sort(order[is_duplicate])
    runs = run_offsets(
        doc_ids[duplicates], starts[duplicates] - np.arange(len(duplicates))
    )
    first = duplicates[runs[:-1]]
    last = duplicates[runs[1:] - 1]
    spans = {
        "doc_id": doc_ids[first],
        "start": starts[first],
        "end": starts[last] + window,
    }
    yield dict.fromkeys(
        ("symbol", "windows", "part", "parts"), pa.nulls(len(first))
    ) | spans

    pending = order[~is_duplicate & (num_partitions[order] > 1)]
    target_partitions = fingerprints % num_partitions
    pending = pending[np.lexsort((target_partitions[pending], symbols[pending]))]
    runs = run_offsets(symbols[pending], target_partitions[pending])
    first = pending[runs[:-1]]
    yield dict.fromkeys(spans, pa.nulls(len(first))) | {
        "symbol": symbols[first],
        "windows": to_list_array(windows.take(pending), runs),
        "part": target_partitions[first],
        "parts": np.ones_like(first),
    }


def _remove_word_spans(texts: list[bytes], spans: list[Spans]) -> Columns:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    words, kept_texts = Words(texts), list(texts)
    for i, (starts, ends) in enumerate(spans):
        if len(starts):
            byte_offsets = (
                words.starts[words.offsets[i] : words.offsets[i + 1]]
                - words.text_starts[i]
            )
            byte_offsets = np.append(byte_offsets, len(texts[i]))
            remaining = remove_spans(texts[i], byte_offsets[starts], byte_offsets[ends])
            kept_texts[i] = (
                remaining.rstrip() if ends[-1] == words.counts[i] else remaining
            )
    return {
        "kept_text": kept_texts,
        "n_words": words.counts,
        "n_removed": [(ends - starts).sum() for starts, ends in spans],
    }
