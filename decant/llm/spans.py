"""Helpers shared by both passage deduplication methods: splitting documents into pieces and removing spans.

Both methods assign each window an *anchor* that depends only on its content, so identical windows have the
same anchor. Adjacent windows usually share an anchor, and a run of such windows is called a *piece*.
Shuffling one small row per piece finds every candidate duplicate window at a fraction of the text's size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, shiftleft, struct
from pyspark.sql.types import StructType

from decant.llm.arrays import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    run_offsets,
)
from decant.llm.tasks import Columns, map_texts, text_bytes

Spans = tuple[np.ndarray, np.ndarray]


def split_by_anchor(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each piece, given the window anchors of concatenated texts.

    Windows that cross a text boundary are excluded.
    """
    past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_offsets(anchors), offsets, past_last_window]))
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    stops = bounds[1:][bounds[:-1] < bounds[1:]]
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_valid = starts < past_last_window[text_idx]
    return text_idx[is_valid], starts[is_valid], stops[is_valid] + window - 1


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``doc_id, start, end`` rows into a ``spans`` array per document, packing each span into a long."""
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    return spans.groupBy("doc_id").agg(collect_list(packed).alias("spans"))


def unpack_spans(packed: np.ndarray) -> Spans:
    """Unpack spans from :func:`group_spans_by_document` into start and end arrays."""
    return packed >> 32, packed & 0xFFFFFFFF


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove byte spans from the text. The spans must be sorted and non-overlapping."""
    return b"".join(
        [
            text[start:end]
            for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
        ]
    )


def rewrite_documents(
    documents: DataFrame,
    spans: DataFrame,
    doc_id: str,
    text: str,
    transform: Callable[[list[bytes], list[Spans]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each document's text and merged spans, adding its columns and the ``removed`` spans.

    The text column and any columns that collide with the new names are dropped; the rest pass through.
    """
    added_schema = StructType.fromDDL(
        f"{schema}, removed array<struct<start: long, end: long>>"
    )
    dropped_columns = {name.lower() for name in [*added_schema.names, text]}
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in dropped_columns
    ]
    row = struct(
        *(
            col(f"`{name.replace('`', '``')}`").alias(f"c{i}")
            for i, name in enumerate(passthrough_columns)
        )
    )
    input_df = documents.select(
        row.alias("row"), col(doc_id).cast("long").alias("doc_id"), text_bytes(text)
    )

    def rewrite(chunk: pa.RecordBatch, texts: list[bytes]) -> Columns:
        packed = chunk["spans"].values.to_numpy()
        offsets = chunk["spans"].offsets.to_pylist()
        merged = [
            merge_spans(*unpack_spans(packed[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        ]
        starts, ends = zip(*merged)
        bounds = pa.StructArray.from_arrays(
            [np.concatenate(starts), np.concatenate(ends)], ["start", "end"]
        )
        removed = to_list_array(bounds, lengths_to_offsets(list(map(len, starts))))
        return {"row": chunk["row"], "removed": removed} | transform(texts, merged)

    result = map_texts(
        input_df.join(spans, "doc_id", "left"),
        rewrite,
        StructType([input_df.schema["row"], *added_schema]),
    )
    return result.select("row.*", *added_schema.names).toDF(
        *passthrough_columns, *added_schema.names
    )
