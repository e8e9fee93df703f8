"""Example-based and property-based tests for column expressions."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from decant.functions import dates, numbers, products, rules, text
from tests.builders import INF, NAN, parse_date, evaluate_expression, session_settings

few_examples = settings(max_examples=5, deadline=None, database=None)


def check(spark, function, data_type: str, cases: dict) -> None:
    assert (
        dict(
            zip(cases, evaluate_expression(spark, function(col("x")), data_type, cases))
        )
        == cases
    )


def test_snake_case(spark):
    cases = {
        "Product ID": "product_id",
        "CLIENTNUM": "clientnum",
        "Unit Price ($)": "unit_price",
        "__a.b--c": "a_b_c",
        "orderDate": "orderdate",
        "Tamaño": "tama_o",
        "İlk Not\n": "lk_not",
        "Temp K": "temp",
        "%%": "",
    }
    check(spark, text.snake_case, "string", cases)
    assert {header: text.snake_case_name(header) for header in cases} == cases


@few_examples
@given(st.lists(st.text(), min_size=30))
def test_snake_case_matches_python_version_and_is_idempotent(spark, headers):
    names = [text.snake_case_name(header) for header in headers]
    assert (
        evaluate_expression(spark, text.snake_case(col("x")), "string", headers + names)
        == names + names
    )


def test_category_label(spark):
    check(
        spark,
        text.category_label,
        "string",
        {" DORÉ ": "doré", "\tA": "\ta", " ": "unknown", None: "unknown"},
    )


def test_try_number_accepts_only_decimal_strings(spark):
    valid = {"2.5": 2.5, "1e2": 100.0, "-1": -1.0, "+.5": 0.5, "5.": 5.0, " 2 ": 2.0}
    invalid = dict.fromkeys(
        [
            "",
            ".",
            "1d",
            "1F",
            "0x1p3",
            "1_0",
            "NaN",
            "inf",
            "2\n",
            "\t2",
            "٢",
            "1e",
            None,
        ]
    )
    check(spark, numbers.try_number, "string", valid | invalid)


def test_try_whole_number_is_exact(spark):
    valid = {
        "3": 3,
        " +3 ": 3,
        "2.0": 2,
        "1e3": 1000,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = dict.fromkeys(
        ["2.5", "1e-30", "1e999", "9007199254740993.5", "1d", "NaN", "", None]
    )
    check(spark, numbers.try_whole_number, "string", valid | boundaries | invalid)


def test_finite_or_null(spark):
    assert (
        evaluate_expression(
            spark,
            numbers.finite_or_null(col("x")),
            "double",
            [1.5, NAN, INF, -INF, None],
        )
        == [1.5] + [None] * 4
    )


def test_serial_to_date(spark):
    valid = {
        44259.75: "2021-03-04",
        0.0: "1899-12-30",
        -0.5: "1899-12-29",
        60.0: "1900-02-28",
        61.0: "1900-03-01",
    }
    boundaries = {-81182.0: "1677-09-22", 132320.99: "2262-04-11"}
    invalid = dict.fromkeys([-81182.01, 132321.0, 1e7, 1e300, NAN, -INF, None])
    check(
        spark,
        lambda serial: dates.iso_date(dates.serial_to_date(serial)),
        "double",
        valid | boundaries | invalid,
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_text_to_date(spark, zone):
    date_strings = [
        "2011-12-30",
        " 2011-12-30T23:59:59 ",
        "2011-12-30 00:00:00",
        "12/30/2011",
    ]
    valid = dict.fromkeys(date_strings, parse_date("2011-12-30"))
    invalid = [
        "2023-02-30",
        "31/12/2023",
        "45012",
        "2021-3-4",
        "2021-03-04 24:00:00",
        "2021-03-04 ok",
        "2021-03-04\n",
    ]
    cases = (
        valid
        | {"3/4/2021": parse_date("2021-03-04")}
        | dict.fromkeys([*invalid, "1677-09-21", "4/12/2262", "", None])
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        check(spark, dates.text_to_date, "string", cases)


def test_text_to_date_accepts_custom_formats(spark):
    day_first_format = dates.DateFormat(r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3-$2-$1")
    cases = {"4.3.2021": parse_date("2021-03-04"), "2021-03-04": None}
    check(
        spark,
        lambda column: dates.text_to_date(column, [day_first_format]),
        "string",
        cases,
    )


@few_examples
@given(st.lists(st.dates(dates.FIRST_VALID_DAY, dates.LAST_VALID_DAY), min_size=30))
def test_dates_round_trip_through_serials_and_strings(spark, days):
    serials = [(value - dt.date(1899, 12, 30)).days + 0.5 for value in days]
    assert (
        evaluate_expression(spark, dates.serial_to_date(col("x")), "double", serials)
        == days
    )
    assert (
        evaluate_expression(
            spark, dates.text_to_date(dates.iso_date(col("x"))), "date", days
        )
        == days
    )


def test_classify_uses_first_matching_rule(spark):
    tier_expr = rules.classify([("x < 1", "it's small"), ("x < 10", "a\\b")], "large")
    assert evaluate_expression(spark, tier_expr, "int", [0, 5, 10, None]) == [
        "it's small",
        "a\\b",
        "large",
        "large",
    ]


def test_decode_falls_back_to_default(spark):
    check(
        spark,
        lambda code: rules.decode(code, {"a": 1, "b": 2}, -1),
        "string",
        {"b": 2, "B": -1, None: -1},
    )


def test_rejects_unknown_product_code_layout(spark):
    with pytest.raises(ValueError, match="layout"):
        products.split_product_code(col("x"), "dotted")
