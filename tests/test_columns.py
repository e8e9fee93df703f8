"""Tests for column name normalization, null filtering, date normalization and schema conformance."""

import pytest
from pyspark.sql.types import StructType

from decant.operators.columns import (
    SchemaError,
    conform_to_schema,
    normalize_columns,
    normalize_date,
    filter_not_null,
)
from tests.builders import NAN, parse_date, create_df, time
from tests.compare import assert_same_rows


@pytest.fixture
def declared(spark):
    return StructType.fromDDL("name string, count bigint, price double, day date")


def test_renames_columns_to_snake_case(spark):
    df = spark.range(1).selectExpr("id", "id").toDF("Order.ID", "Unit Price ($)")
    assert normalize_columns(df).columns == ["order_id", "unit_price"]


@pytest.mark.parametrize("headers", [("A B", "a_b"), ("fine", "%%")])
def test_rejects_empty_and_colliding_column_names(spark, headers):
    with pytest.raises(SchemaError):
        normalize_columns(spark.range(1).selectExpr("id", "id").toDF(*headers))


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        ("double", 44259.75, 1e7),
        ("bigint", 44259, 2**62),
        ("string", "3/4/2021", "44259"),
        ("timestamp_ntz", time("2021-03-04 23:10"), time("1600-01-01")),
        ("date", parse_date("2021-03-04"), parse_date("9999-12-31")),
    ],
)
def test_normalizes_dates_by_column_type(spark, data_type, valid, invalid):
    df = create_df(spark, f"`sold.on` {data_type}", [(valid,), (invalid,), (None,)])
    assert_same_rows(
        filter_not_null(normalize_date(df, "sold.on"), ["sold.on"]),
        [(parse_date("2021-03-04"),)],
    )


def test_normalize_date_rejects_unsupported_column_type(spark):
    with pytest.raises(SchemaError):
        normalize_date(create_df(spark, "sold boolean", []), "sold")


def test_conform_matches_by_name_and_fills_missing_columns(spark, declared):
    df = create_df(
        spark,
        "day string, price float, count double",
        [("2021-03-04", 2.5, 2.0), (None, NAN, NAN)],
    )
    conformed_df = conform_to_schema(df, declared)
    assert conformed_df.schema.simpleString() == declared.simpleString()
    assert_same_rows(
        conformed_df,
        [(None, 2, 2.5, parse_date("2021-03-04")), (None, None, None, None)],
    )


def test_conform_rejects_extra_columns_unless_configured_to_drop(spark, declared):
    df = create_df(spark, "name string, note string", [("a", "b")])
    with pytest.raises(SchemaError, match="note"):
        conform_to_schema(df, declared)
    assert_same_rows(
        conform_to_schema(df, declared, extra="drop"), [("a", None, None, None)]
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("count double", 2.5),
        ("count double", 1e19),
        ("count boolean", True),
        ("price string", "1d"),
        ("day string", "2021"),
    ],
)
def test_conform_raises_on_invalid_cast(spark, declared, column, value):
    with pytest.raises(Exception, match="does not fit column"):
        conform_to_schema(create_df(spark, column, [(value,)]), declared).collect()
