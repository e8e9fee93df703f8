"""Benchmark contamination detection using approximate word-level matching.

An item that may differ by ``k`` edits is split into ``k + 1`` pieces (seeds). By the pigeonhole principle, any
match contains one of them unchanged. Exact seed hits are found by hashing, and only the words around a hit are
verified with Myers's bit-parallel edit distance, so no match is missed and most words are scanned only once.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. In scripts written
without spaces, each character is treated as a word.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, sort_array, xxhash64

from decant.llm.arrays import GOLDEN_RATIO_64, merge_spans, concat_ranges, run_offsets
from decant.llm.tasks import text_bytes, make_text_udf
from decant.llm.words import Words, hash_ngrams

_ASCII_FOLDING = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)
_OTHER_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


class _BenchmarkIndex(NamedTuple):
    """Word hashes and maximum edit distances of the benchmark items, plus their pieces sorted by hash."""

    item_ids: list
    words: np.ndarray
    item_offsets: np.ndarray
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_starts: np.ndarray
    piece_sizes: frozenset[int]
    sieve: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``matches`` array to ``documents``, and a ``contaminated`` flag for rows with any match.

    An item of ``n`` words matches a passage within ``floor(error_rate * n)`` word insertions, deletions
    and substitutions. ``matches`` contains ``item_id, distance, start, end`` for each item's closest
    passage, measured in words. Ties are broken by earliest end, then by shortest length.

    Documents are never shuffled. The benchmark is broadcast in blocks of about ``block_bytes`` of text.

    Documents and items that are null or have no words never match, and an empty benchmark flags nothing.
    Texts are never truncated. Benchmark items are deduplicated; duplicate documents and null ids pass
    through. Existing ``matches`` and ``contaminated`` columns are overwritten; all others are preserved.
    """
    matches_df = documents.withColumn(
        "matches",
        _build_matches_column(
            benchmark, text_col, error_rate, block_bytes, item_id_col, item_text_col
        ),
    )
    return matches_df.withColumn("contaminated", F.size("matches") > 0)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, leaving all columns unchanged."""
    return documents.filter(
        F.size(
            _build_matches_column(
                benchmark, text_col, error_rate, block_bytes, item_id_col, item_text_col
            )
        )
        == 0
    )


def find_best_match_end(
    pattern: Sequence[int], passage: Iterable[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``passage``, and the first such span's end.

    Uses Myers's algorithm (JACM 1999): the bit vectors ``vp`` and ``vn`` hold the positive and negative
    vertical deltas in one column of the distance matrix.
    """
    match_masks: defaultdict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    distance, best = len(pattern), (len(pattern), 0)
    for end, word in enumerate(passage, 1):
        eq = match_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _build_matches_column(
    benchmark: DataFrame,
    text_col: str,
    error_rate: float,
    block_bytes: int,
    item_id_col: str,
    item_text_col: str,
) -> Column:
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items_df = benchmark.select(
        col(item_id_col).alias("item_id"), text_bytes(item_text_col)
    ).distinct()
    num_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / block_bytes
        ),
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    sc = benchmark.sparkSession.sparkContext

    def match_block(block_id: int) -> Column:
        block_items = (
            items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            )
            .toArrow()
            .to_pydict()
        )
        broadcast_index = sc.broadcast(
            tuple(_build_index(block_items["item_id"], block_items["text"], error_rate))
        )
        return make_text_udf(
            lambda texts: _search_index(texts, _BenchmarkIndex(*broadcast_index.value)),
            f"array<struct<item_id: {id_type}, distance: int, start: long, end: long>>",
        )(text_col)

    return sort_array(concat(*map(match_block, range(num_blocks))))


def _normalize_words(texts: Sequence[bytes]) -> Words:
    """Tokenize each text into case-folded alphanumeric words."""
    normalized = [text.translate(_ASCII_FOLDING) for text in texts]
    non_ascii_indices = [i for i, text in enumerate(normalized) if not text.isascii()]
    if non_ascii_indices:
        column = pa.array(
            [
                normalized[i].decode(errors="replace").casefold()
                for i in non_ascii_indices
            ]
        )
        column = pc.replace_substring_regex(
            column, f"{_OTHER_PUNCTUATION}|{_UNSPACED_SCRIPTS}", r" \1 "
        )
        for i, text in zip(non_ascii_indices, column.cast(pa.binary()).to_pylist()):
            normalized[i] = text
    return Words(normalized)


def _build_index(
    item_ids: list, texts: list[bytes], error_rate: float
) -> _BenchmarkIndex:
    words = _normalize_words(texts)
    hashes = words.hashes()
    max_edits = np.floor(words.counts * error_rate + 1e-9).astype(np.int64)
    piece_counts = np.minimum(max_edits + 1, words.counts)
    item_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    starts = piece_indices * words.counts[item_indices] // piece_counts[item_indices]
    sizes = (piece_indices + 1) * words.counts[item_indices] // piece_counts[
        item_indices
    ] - starts
    piece_hashes = np.zeros(len(item_indices), np.uint64)
    piece_sizes = frozenset(sizes.tolist())
    for size in piece_sizes:
        piece_hashes[sizes == size] = hash_ngrams(hashes, size)[
            (words.offsets[item_indices] + starts)[sizes == size]
        ]
    prefilter = np.zeros(32 << len(item_indices).bit_length(), bool)
    prefilter[piece_hashes.view(np.int64) & (len(prefilter) - 1)] = True
    order = np.argsort(piece_hashes)
    return _BenchmarkIndex(
        item_ids,
        hashes,
        words.offsets,
        max_edits,
        piece_hashes[order],
        item_indices[order],
        starts[order],
        piece_sizes,
        prefilter,
    )


def _find_seed_hits(hashes: np.ndarray, index: _BenchmarkIndex) -> Iterator[np.ndarray]:
    """Yield a two-row array per piece size: the word position and the piece index of each exact hit."""
    ngram_hashes = hashes
    for size in range(1, min(len(hashes), max(index.piece_sizes, default=0)) + 1):
        if size > 1:
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[size - 1 :]
        if size in index.piece_sizes:
            positions = np.flatnonzero(
                index.sieve[ngram_hashes.view(np.int64) & (len(index.sieve) - 1)]
            )
            first = np.searchsorted(index.piece_hashes, ngram_hashes[positions])
            counts = (
                np.searchsorted(
                    index.piece_hashes, ngram_hashes[positions], side="right"
                )
                - first
            )
            yield np.stack([np.repeat(positions, counts), concat_ranges(first, counts)])


def _search_index(
    texts: list[bytes], index: _BenchmarkIndex
) -> list[list[dict[str, Any]]]:
    words = _normalize_words(texts)
    hashes = words.hashes()
    positions, piece_indices = np.hstack(
        [np.zeros((2, 0), np.int64), *_find_seed_hits(hashes, index)]
    )
    doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    item_indices = index.piece_items[piece_indices]
    order = np.lexsort((item_indices, doc_indices))
    doc_indices = doc_indices[order]
    item_indices = item_indices[order]
    item_starts = (positions - index.piece_starts[piece_indices])[
        order
    ] - words.offsets[doc_indices]

    matches: list[list[dict[str, Any]]] = [[] for _ in texts]
    offsets = run_offsets(doc_indices, item_indices).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        doc_idx = doc_indices[start]
        item_idx = item_indices[start]
        pattern = index.words[
            index.item_offsets[item_idx] : index.item_offsets[item_idx + 1]
        ].tolist()
        document = hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
        if best_match := _verify_candidates(
            pattern, int(index.budgets[item_idx]), document, item_starts[start:stop]
        ):
            matches[doc_idx].append({"item_id": index.item_ids[item_idx]} | best_match)
    return matches


def _verify_candidates(
    pattern: list[int], max_edits: int, document: np.ndarray, starts: np.ndarray
) -> dict[str, int] | None:
    """Return the closest passage within ``max_edits``, if any. Candidate ``starts`` assume no insertions or deletions."""
    window_starts, window_ends = merge_spans(
        np.maximum(starts - max_edits, 0), starts + len(pattern) + max_edits
    )
    candidates = []
    for window_start, window_end in zip(window_starts.tolist(), window_ends.tolist()):
        distance, end = find_best_match_end(
            pattern, document[window_start:window_end].tolist()
        )
        candidates.append((distance, window_start + end))
    distance, end = min(candidates)
    if distance > max_edits:
        return None
    _, length = find_best_match_end(
        pattern[::-1],
        document[max(0, end - len(pattern) - distance) : end].tolist()[::-1],
    )
    return {"distance": distance, "start": end - length, "end": end}
