"""Pack documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of ``n`` tokens costs ``n + attention_weight * n**2``.
Documents are assigned longest first, each to the lowest-cost sequence with enough free space. Sequences then
take roughly the same time to train on, which avoids straggler devices.
"""

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from decant.llm.arrays import lengths_to_offsets
from decant.llm.tasks import (
    Columns,
    TextChunk,
    map_batches,
    text_bytes,
    iter_text_chunks,
)
from decant.llm.tokens import Encoder, WordEncoder

# For model width d, a token costs about 24 * d**2 operations and a causal token pair 2 * d. Assumes d = 512.
ATTENTION_WEIGHT = 1 / 6144


class Piece(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``, placed at ``offset`` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


class _Pool(NamedTuple):
    """A group of documents to pack together, with their token ids concatenated."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_sequences: int = 2048,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Return one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, cost, ids``.

    Each document is encoded as its token ids followed by ``end_id``; ``ids`` holds the piece's slice as
    little-endian uint32 values. Each task packs its own partition in pools of about ``pool_sequences``
    sequences, so there is no shuffle and each pool has less than one sequence of padding. Sequence ids are
    unique but not consecutive, and depend on the partitioning; repartition first to mix documents from across
    the dataset. Set ``by_word`` for a tokenizer that drops whitespace (see
    :class:`~decant.llm.tokens.WordEncoder`).

    Null or empty text is encoded as just ``end_id``. A document is split only if it exceeds ``capacity`` or
    does not fit in any sequence. Ties go to the earlier row and the earlier sequence. All rows are packed,
    including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Workers retain broadcast values across tasks, so the encoder stored here and its cache are reused.
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = (WordEncoder if by_word else Encoder)(
                tokenizer_bc.value["definition"]
            )
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(
            iter_text_chunks(batches),
            tokenizer_bc.value["encoder"],
            end_id,
            pool_sequences * capacity,
        ):
            pieces = Piece(
                *np.array(
                    sorted(
                        assign_to_sequences(
                            pool.lengths.tolist(), capacity, attention_weight
                        )
                    )
                ).T
            )
            starts = lengths_to_offsets(pool.lengths)[pieces.document] + pieces.start
            yield {
                "doc_id": pool.doc_ids.take(pieces.document),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": pool.lengths[pieces.document],
                "sequence_id": next_sequence_id + pieces.sequence,
                "offset": pieces.offset,
                "cost": pieces.length + attention_weight * pieces.length**2.0,
                "ids": [
                    pool.ids[start:end].tobytes()
                    for start, end in zip(starts, starts + pieces.length)
                ],
            }
            next_sequence_id += pieces.sequence[-1] + 1

    texts = documents.select(col(doc_id).alias("doc_id"), text_bytes(text))
    piece_schema = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
    return map_batches(
        texts,
        pack_partition,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {piece_schema}",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids``, ``n_tokens``, ``cost`` and attention mask ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        sorted_pieces["offset"].alias("offsets"),
    )


def assign_to_sequences(
    lengths: list[int], capacity: int, attention_weight: float
) -> Iterator[Piece]:
    """Pack documents with the given lengths into the minimum number of sequences.

    Each full slice of ``capacity`` tokens gets its own sequence. A piece that does not fit in any sequence is
    split to fill the one with the most free space, and the remainder is requeued by length.
    """
    pending, n_full_sequences = [], 0
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield Piece(n_full_sequences, 0, doc_index, start, capacity)
            n_full_sequences += 1
        if remainder:
            pending.append((-remainder, doc_index, length - remainder))
    heapq.heapify(pending)

    # Lengths are non-increasing, so a sequence that can fit one piece can also fit any later one.
    free_space_heap = [
        (-capacity, 0.0, sequence)
        for sequence in range(n_full_sequences, -(-sum(lengths) // capacity))
    ]
    eligible_by_cost: list[tuple[float, int, int]] = []
    while pending:
        neg_size, doc_index, start = heapq.heappop(pending)
        length = -neg_size
        while free_space_heap and (
            -free_space_heap[0][0] >= length or not eligible_by_cost
        ):
            neg_size, cost, sequence = heapq.heappop(free_space_heap)
            heapq.heappush(eligible_by_cost, (cost, sequence, -neg_size))
        cost, sequence, free_space = heapq.heappop(eligible_by_cost)
        n_placed = min(length, free_space)
        yield Piece(sequence, capacity - free_space, doc_index, start, n_placed)
        if n_placed < free_space:
            heapq.heappush(
                free_space_heap,
                (
                    n_placed - free_space,
                    cost + n_placed + attention_weight * n_placed**2,
                    sequence,
                ),
            )
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, doc_index, start + n_placed))


def _iter_token_pools(
    chunks: Iterable[TextChunk], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[_Pool]:
    def concat_pools(parts: list[_Pool]) -> _Pool:
        doc_ids, token_ids, lengths = zip(*parts)
        return _Pool(
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids, dtype="<u4"),
            np.concatenate(lengths),
        )

    parts, n_tokens = [], 0
    for chunk, texts in chunks:
        token_ids, offsets = encoder.encode(texts)
        parts.append(
            _Pool(
                chunk["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
        )
        n_tokens += len(parts[-1].ids)
        if n_tokens >= pool_tokens:
            pool, parts, n_tokens = concat_pools(parts), [], 0
            yield pool
    if parts:
        yield concat_pools(parts)
