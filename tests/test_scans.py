"""Test headers, inferred types, schema drift and type mismatches in archived files against brute-force references."""

from collections import defaultdict

import pytest

from decant.plans import queries
from decant.sources.datasets import JSON_ARCHIVE, WORKBOOK_ARCHIVE
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def files(medium_data):
    return brute_force.read_archived_files(medium_data)


def test_header_names(spark, medium_data, files):
    assert_same_rows(
        queries.snake_case_columns(spark, medium_data),
        brute_force.get_header_mappings(files),
    )


def test_inferred_types(spark, medium_data, files):
    values_by_column = defaultdict(list)
    for file in files:
        for header, _, value in (
            cell
            for cells in file.records.values()
            for cell in cells
            if cell[0] is not None
        ):
            values_by_column[file.source, file.file_id, header].append(value)

    def infer_type(values: list) -> str:
        if all(map(brute_force.is_bigint, values)):
            return "bigint"
        value_types = "+".join(set(map(brute_force.kind, values)))
        return {"number": "double", "date": "timestamp", "boolean": "boolean"}.get(
            value_types, "string"
        )

    expected = [
        (*column, infer_type(values), len(values))
        for column, values in values_by_column.items()
    ]
    assert_same_rows(queries.source_type_inference(spark, medium_data), expected)


def test_schema_drift(spark, medium_data, files):
    drift_timestamps = defaultdict(list)
    for file in (file for file in files if file.headers):
        for name in set(file.names) ^ set(file.schema.names):
            drift = "extra" if name in file.names else "missing"
            drift_timestamps[
                file.source, file.received_at.date().replace(day=1), name, drift
            ].append(file.received_at)
    expected = [
        (*drift_key, len(timestamps), min(timestamps))
        for drift_key, timestamps in drift_timestamps.items()
    ]
    assert_same_rows(queries.source_schema_drift(spark, medium_data), expected)


def test_type_mismatches(spark, medium_data, files):
    expected = [
        (file.source, file.file_id, *mismatch)
        for file in files
        for mismatch in file.misfits()
    ]
    assert expected
    assert_same_rows(
        queries.source_misfit_values(spark, medium_data).drop("value"), expected
    )
