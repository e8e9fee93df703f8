"""Parse WARC records (ISO 28500) from files or a binary column into DataFrame rows."""

import datetime as dt
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from decant.llm.tasks import Columns, map_batches

RECORD_COLUMNS = {
    "record_id": "string",
    "type": "string",
    "url": "string",
    "date": "timestamp",
    "profile": "string",
    "payload_digest": "string",
    "truncated": "boolean",
    "status": "int",
    "headers": "array<struct<name: string, value: string>>",
    "payload": "binary",
}

_OUTPUT_BYTES = 4 << 20
_READ_BYTES = 1 << 24


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files under ``path``. Each file is read by one task, and its raw bytes must fit in memory."""
    return parse_warc(
        spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    )


def parse_warc(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a column of plain or gzipped WARC data into one row of :data:`RECORD_COLUMNS` per record.

    For HTTP responses, ``status``, ``headers`` and ``payload`` come from the message, with the body left undecoded.
    Otherwise ``payload`` is the entire block. Incomplete records are flagged as ``truncated``. On malformed data,
    one row of type ``unreadable`` replaces the rest of the archive. Null and empty values produce no rows.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for data in (
            value.as_py()
            for batch in batches
            for value in batch["content"]
            if value.is_valid
        ):
            for record in _iter_records(data):
                buffer.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 512
                if buffered_bytes > _OUTPUT_BYTES:
                    yield _records_to_columns(buffer)
                    buffer, buffered_bytes = [], 0
        yield _records_to_columns(buffer)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_batches(
        archives.select(col(content_col).cast("binary").alias("content")),
        parse_partition,
        schema,
    )


def _records_to_columns(records: list[dict[str, Any]]) -> Columns:
    return {name: [record.get(name) for record in records] for name in RECORD_COLUMNS}


def _iter_records(data: bytes) -> Iterator[dict[str, Any]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(data))
        if data.startswith(b"\x1f\x8b")
        else io.BytesIO(data)
    )
    try:
        for line in iter(stream.readline, b""):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("Expected a WARC version line.")
    except (EOFError, KeyError, OSError, ValueError, zlib.error):
        yield {"type": "unreadable"}


def _parse_record(stream: IO[bytes]) -> dict[str, Any]:
    fields = {name.lower(): value for name, value in _parse_header_fields(stream)}
    remaining_bytes = int(fields["content-length"])
    chunks = []
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, _READ_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    block = b"".join(chunks)
    record = {
        "record_id": fields.get("warc-record-id"),
        "type": fields.get("warc-type", "").lower(),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile"),
        "payload_digest": fields.get("warc-payload-digest"),
        "truncated": remaining_bytes > 0 or "warc-truncated" in fields,
        "payload": block,
    }
    if record["type"] in ("response", "revisit") and block.startswith(b"HTTP/"):
        message = io.BytesIO(block)
        status = b"".join(message.readline().split()[1:2])
        record["status"] = (
            int(status) if status.isdigit() and len(status) == 3 else None
        )
        record["headers"], record["payload"] = (
            _parse_header_fields(message),
            message.read(),
        )
    return record


def _parse_header_fields(stream: IO[bytes]) -> list[tuple[str, str]]:
    """Parse ``(name, value)`` pairs up to the next blank line, unfolding indented continuation lines."""
    fields: list[tuple[str, str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if fields and line[0] in " \t":
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_timestamp(text: str) -> dt.datetime | None:
    try:
        timestamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
