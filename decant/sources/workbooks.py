"""Decode XLSX workbooks into blocks (see :mod:`decant.sources.blocks`).

ZIP archives are not splittable, so decoding is parallelized per file. The format limits a sheet to
1,048,576 rows. Large sheets are converted to Arrow blocks incrementally and never held in full as Python objects.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from decant.sources import values, xlsx
from decant.sources.blocks import FileFormat

cloudpickle.register_pickle_by_value(xlsx)

_COLUMN_MAP_TYPE = pa.map_(pa.int32(), pa.string())
_RECORD_TYPE = pa.struct({"record_key": pa.string(), "cells": _COLUMN_MAP_TYPE})
_BLOCK_TYPE = pa.struct(
    {
        "block_no": pa.int32(),
        "error": pa.string(),
        "headers": _COLUMN_MAP_TYPE,
        "records": pa.list_(_RECORD_TYPE),
    }
)

_BYTES_PER_BATCH = 2**18


def decode_workbooks(
    files: DataFrame, keep_header_row: bool = False, block_rows: int = 2000
) -> DataFrame:
    """Decode the first sheet of each workbook into blocks of records keyed by row number.

    Text cells in row 1 are the headers. With ``keep_header_row``, row 1 is also emitted as a record.
    An unreadable workbook produces a block containing the error message instead of failing the task.
    """
    metadata_fields = [
        field for field in files.schema if field.name not in ("layout", "content")
    ]

    def iter_sheet_blocks(content: bytes) -> Iterator[tuple[dict, list]]:
        headers, records = {}, []
        for row_no, cells in xlsx.Workbook(content).rows():
            if row_no == 1:
                headers = {
                    col: value[1:]
                    for col, value in sorted(cells.items())
                    if value[0] == xlsx.TEXT_MARKER
                }
            if row_no > 1 or keep_header_row:
                records.append((str(row_no), cells))
            if len(records) == block_rows:
                yield headers, records
                records = []
        yield headers, records

    def decode_workbook(content: bytes) -> list[pa.Array]:
        """Decode one workbook, buffering all blocks because parsing can fail partway through the sheet."""
        try:
            return [
                pa.array([(block_no, None, *block)], _BLOCK_TYPE)
                for block_no, block in enumerate(iter_sheet_blocks(content))
            ]
        except MemoryError:
            raise
        except Exception as exc:
            return [
                pa.array(
                    [(0, f"not a readable workbook: {exc!a}", None, None)], _BLOCK_TYPE
                )
            ]

    def build_batch(
        input_batch: pa.RecordBatch, file_indices: list[int], blocks: list[pa.Array]
    ) -> pa.RecordBatch:
        metadata = input_batch.drop_columns("content").take(file_indices)
        return pa.record_batch(
            metadata.columns + pa.concat_arrays(blocks).flatten(),
            metadata.column_names + _BLOCK_TYPE.names,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, buffered_bytes = [], [], 0
            for file_index, content in enumerate(batch["content"]):
                for block in decode_workbook(content.as_py()):
                    file_indices.append(file_index)
                    blocks.append(block)
                    buffered_bytes += block.get_total_buffer_size()
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_batch(batch, file_indices, blocks)
                        file_indices, blocks, buffered_bytes = [], [], 0
            if blocks:
                yield build_batch(batch, file_indices, blocks)

    schema = StructType(metadata_fields + from_arrow_type(_BLOCK_TYPE).fields)
    return files.select(
        *(field.name for field in metadata_fields), "content"
    ).mapInArrow(decode_batches, schema)


XLSX = FileFormat(decode_workbooks, string_kinds=(values.TEXT, values.NUMBER))
