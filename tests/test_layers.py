"""Test curated and business layer transformations against hand-computed expected rows."""

import pytest

from decant import schemas
from decant.plans.business import customer_churn_risk, daily_sales_report
from decant.plans.curated import curate_clients, curate_sales, dropped_sales
from decant.plans.sheet_dates import repair_sheet_dates
from tests.builders import NAN, parse_date, create_df, time
from tests.compare import assert_same_rows

MONDAY = parse_date("2024-01-01")
TUESDAY = parse_date("2024-01-02")

# Each case pairs an input (order ID, order date, product ID, quantity, unit price) with the
# expected (coffee type, roast type, size, price, sales), or None if the row is dropped.
ORDER_LINE_CASES = [
    (("O1", MONDAY, "RM1", 2, None), ("Regular", "Medium", 1.0, 5.0, 10.0)),
    (("O1", MONDAY, "R-M-1", 1, 8.0), ("Regular", "Unknown", None, 8.0, 8.0)),
    (("O2", MONDAY, "ED0.5", 3, NAN), ("Espresso", "Dark", 0.5, 3.0, 9.0)),
    (("O3", MONDAY, "LS2.5", None, None), ("Latte", "Light", 2.5, 6.0, None)),
    (("O4", TUESDAY, "AL1", 2, None), ("Americano", "Unknown", 1.0, 4.5, 9.0)),
    (("O5", TUESDAY, "MM-1", -1, None), ("Mocha", "Medium", -1.0, 6.5, -6.5)),
    (("O6", TUESDAY, "MD", 4, 0.0), ("Mocha", "Dark", None, 0.0, 0.0)),
    (("O7", TUESDAY, "rm1", 1, None), ("Unknown", "Unknown", 1.0, 5.0, 5.0)),
    (("O8", TUESDAY, None, 2, None), ("Unknown", "Unknown", None, 5.0, 10.0)),
    (("", TUESDAY, "🍵D1", 1, 2.0), ("Unknown", "Dark", 1.0, 2.0, 2.0)),
    ((None, TUESDAY, "RM1", 1, None), None),
    (("O9", None, "RM1", 1, None), None),
    ((None, None, "RM1", 1, None), None),
]


@pytest.fixture
def raw_sales(spark):
    ignored_fields = {
        "coffee_type": "Tea",
        "roast_type": "Burnt",
        "size": "99",
        "sales": -1.0,
    }
    columns = ("order_id", "order_date", "product_id", "quantity", "unit_price")
    return create_df(
        spark,
        schemas.SALES,
        [dict(zip(columns, line)) | ignored_fields for line, _ in ORDER_LINE_CASES],
    )


def test_curated_sales(raw_sales):
    assert_same_rows(
        curate_sales(raw_sales),
        [(*line[:2], None, *curated) for line, curated in ORDER_LINE_CASES if curated],
    )


def test_delimited_layout_parses_both_product_code_formats(raw_sales):
    decoded_df = (
        curate_sales(raw_sales, "delimited")
        .filter("order_id = 'O1'")
        .select("coffee_type", "roast_type", "size")
    )
    assert_same_rows(decoded_df, [("Regular", "Medium", 1.0)] * 2)


def test_dropped_sales_include_rejection_reason(raw_sales):
    reasons = [("no_order_id",), ("no_order_date",), ("no_id_and_no_date",)]
    assert_same_rows(dropped_sales(raw_sales).select("reason"), reasons)


def test_daily_report(raw_sales):
    expected = [
        (MONDAY, "Regular", 18.0, 2, 6.5),
        (MONDAY, "Espresso", 9.0, 1, 3.0),
        (MONDAY, "Latte", None, 1, 6.0),
        (TUESDAY, "Americano", 9.0, 1, 4.5),
        (TUESDAY, "Mocha", -6.5, 2, 3.25),
        (TUESDAY, "Unknown", 17.0, 3, 4.0),
    ]
    assert_same_rows(daily_sales_report(curate_sales(raw_sales)), expected)


def test_churn_flag_and_risk_level(spark):
    cases = [
        ("Existing Customer", 0.05, 3, 0, "High Risk"),
        ("Existing Customer", 0.05, 2, 0, "Medium Risk"),
        ("Existing Customer", 0.05, None, 0, "Medium Risk"),
        ("Existing Customer", 0.1, 3, 0, "Medium Risk"),
        ("Existing Customer ", NAN, 3, 1, "Low Risk"),
        ("Attrited Customer", 0.0, 6, 1, "High Risk"),
        ("existing customer", 0.2, 6, 1, "Low Risk"),
        (None, None, 6, 1, "Low Risk"),
    ]
    columns = (
        "clientnum",
        "attrition_flag",
        "avg_utilization_ratio",
        "months_inactive_12_mon",
    )
    raw_df = create_df(
        spark,
        schemas.CLIENTS,
        [
            dict(zip(columns, (client_id, *case)))
            for client_id, case in enumerate(cases)
        ],
    )
    risk_df = customer_churn_risk(curate_clients(raw_df), keep=["is_churned"])
    expected = [(client_id, *case[3:]) for client_id, case in enumerate(cases)]
    assert_same_rows(
        risk_df.select("clientnum", "is_churned", "churn_risk_level"), expected
    )


def test_date_repair_parses_serials_only_in_serial_columns_and_counts_dropped_rows(
    spark,
):
    cells = [
        (1, {"date_serial": 45292.5}),
        (1, {"date_serial": 1e7}),
        (1, {}),
        (2, {"date_serial": 45292.5}),
        (2, {"date_text": "1/2/2024", "date_serial": 1.0}),
        (3, {"date_time": time("2024-01-01 23:59"), "date_text": "soon"}),
        (3, {"date_serial": NAN}),
    ]
    rows = [
        {"sheet_id": sheet_id, "row_no": row_no, **cell}
        for row_no, (sheet_id, cell) in enumerate(cells)
    ]
    repaired = repair_sheet_dates(create_df(spark, schemas.SHEET_ROWS, rows))
    expected = [(0, "serial", MONDAY), (4, "mixed", TUESDAY), (5, "datetime", MONDAY)]
    assert_same_rows(
        repaired.rows.select("row_no", "column_kind", "order_date"), expected
    )
    assert repaired.dropped_count == 4
