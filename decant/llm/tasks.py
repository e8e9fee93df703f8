"""Helpers for running NumPy code on bounded chunks of rows and returning DataFrames or summed arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from decant.llm.arrays import lengths_to_offsets, run_offsets

Columns = Mapping[str, Any]
TextChunk = tuple[pa.RecordBatch, list[bytes]]

# Bytes of text per chunk, small enough for the derived arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18

# Spark's default limit is 64 MB, and several copies of each batch are in memory during transfer to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

# Array elements per shuffled block of partial sums, and the maximum fan-in of an aggregation task.
_BLOCK_CELLS = 2048
_SUMS_PER_TASK = 1024


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 binary ``text`` column that tasks read, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b"")).alias("text")


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices of about ``target_size``, exceeding it by at most one item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Yield chunks of whole rows holding about ``chunk_bytes`` of text, each paired with its ``text`` values."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            chunk = batch[row_slice]
            yield chunk, chunk["text"].to_pylist()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns as lists, NumPy arrays or Arrow arrays."""
    _set_default_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`iter_text_chunks`, without a shuffle."""
    return map_batches(
        rows,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by integer ``keys`` and call ``func`` with batches of complete groups and their offsets.

    ``applyInArrow`` makes one round trip per group, which is too slow for millions of small groups. The
    caller must bound the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            buffer = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(*(buffer[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from func(buffer[: offsets[-1]], offsets)
            pending_group = buffer[offsets[-1] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def make_text_udf(
    func: Callable[[list[bytes]], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF, avoiding a join back to the input."""
    _set_default_batch_size(SparkSession.active())
    arrow_type = to_arrow_schema(StructType.fromDDL(f"value {return_type}"))[0].type

    def evaluate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_chunks(
            pa.record_batch({"text": column}) for column in columns
        ):
            yield pa.array(func(texts), arrow_type)

    # Mark the UDF nondeterministic so the optimiser does not copy it into a filter and evaluate it twice.
    udf = arrow_udf(evaluate, return_type).asNondeterministic()
    return lambda text: udf(text_bytes(text))


def sum_over_texts(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, list[bytes]], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate texts into a fixed-shape array by calling ``accumulate(array, texts)`` on every chunk.

    Each task computes a partial sum. Executors merge these block by block in a two-level tree aggregation, so
    the driver receives a single array regardless of the number of tasks.
    """
    num_cells = int(np.prod(shape))
    schema = "block int, cells binary"

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial = np.zeros(num_cells, dtype)
        for _, texts in iter_text_chunks(batches):
            accumulate(partial.reshape(shape), texts)
        blocks = {
            start: partial[start : start + _BLOCK_CELLS]
            for start in range(0, num_cells, _BLOCK_CELLS)
        }
        yield _blocks_to_columns(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def reduce_blocks(
        blocks: DataFrame, keys: Sequence[Column], block_dtype: type
    ) -> DataFrame:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for start, block in zip(batch["block"].to_pylist(), batch["cells"]):
                    sums[start] = sums.get(start, 0) + np.frombuffer(
                        block.as_buffer(), block_dtype
                    ).astype(np.float64)
            yield _blocks_to_columns(sums)

        return map_batches(blocks.repartition(*keys), sum_partition, schema)

    blocks, block_dtype = map_batches(rows, compute_partial_sums, schema), dtype
    if rows.rdd.getNumPartitions() > _SUMS_PER_TASK:
        salted_blocks = blocks.withColumn(
            "team", floor(spark_partition_id() / _SUMS_PER_TASK)
        )
        blocks, block_dtype = (
            reduce_blocks(salted_blocks, [col("block"), col("team")], block_dtype),
            np.float64,
        )
    total = np.zeros(num_cells)
    for start, block in reduce_blocks(blocks, [col("block")], block_dtype).collect():
        total[start : start + _BLOCK_CELLS] = np.frombuffer(block)
    return total.reshape(shape)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``key`` hashes. The result is independent of partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2.0**53
    sample_rate = (1.2 * size + 100) / max(1, rows.count())
    return (
        rows.where(hash_fraction < sample_rate)
        .orderBy(hash_fraction, *rows.columns)
        .limit(size)
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if it is unset. The setting must persist because DataFrames are evaluated lazily."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _blocks_to_columns(blocks: Mapping[int, np.ndarray]) -> Columns:
    return {
        "block": list(blocks),
        "cells": [block.tobytes() for block in blocks.values()],
    }
