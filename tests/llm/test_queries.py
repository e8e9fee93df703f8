"""Tests for the named corpus queries against reference SQL on the sample documents."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from decant.llm import queries
from decant.sqlfiles import load_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passage_removal, "repeated_passage_removal"),
        (queries.near_duplicate_documents, "near_duplicate_documents"),
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out_ids = [
            doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 10 == 0
        ]
        connection.register("held_out_documents", pa.table({"doc_id": held_out_ids}))
        expected = connection.sql(load_sql(statement))
        assert_same_rows(
            query(spark, medium_data).select(expected.columns), expected.fetchall()
        )
