"""Check physical plans for column pruning, predicate pushdown, shuffles and Python UDFs."""

import contextlib
import io
import re

import pytest

from decant.catalogue import get_named_queries
from decant.changes.clients import build_client_history
from decant.operators.lookup import Lookup
from decant.plans import scans
from decant.plans.branches import BANK_JSON
from decant.plans.business import customer_churn_risk, daily_sales_report
from decant.plans.curated import curate_clients, curate_sales
from decant.sources import datasets
from decant.sources.json_files import LAYOUTS, decode_json


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1]
        )
    )


def test_curation_and_risk_levels_need_no_shuffle(spark, small_data):
    sales_df = curate_sales(datasets.RAW_SALES.read(spark, small_data))
    risk_df = customer_churn_risk(
        curate_clients(datasets.RAW_CLIENTS.read(spark, small_data))
    )
    assert "Exchange" not in get_plan_operators(sales_df) + get_plan_operators(risk_df)
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(order_date)]"
        in get_physical_plan(sales_df)
    )
    assert len(get_scanned_columns(sales_df)) == len(get_scanned_columns(risk_df)) == 6


def test_daily_report_uses_partial_aggregation_and_one_shuffle(spark, small_data):
    report_df = daily_sales_report(
        curate_sales(datasets.RAW_SALES.read(spark, small_data))
    )
    operators = [
        op
        for op in get_plan_operators(report_df)
        if op in ("HashAggregate", "Exchange")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert get_scanned_columns(report_df) == {
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
    }


def test_report_view_filter_is_pushed_down(spark, small_data):
    view_df = get_named_queries()["daily_sales_report"](spark, small_data)
    assert "EqualTo(order_date,2024-01-01)" in get_physical_plan(
        view_df.where("order_date = DATE '2024-01-01'")
    )


def test_client_history_without_skew_uses_two_shuffles(spark, small_data):
    assert (
        get_plan_operators(
            build_client_history(datasets.CLIENT_FEED.read(spark, small_data))
        ).count("Exchange")
        == 2
    )


def test_lookup_key_range_is_pushed_down(spark, small_data):
    lookup = Lookup(spark.range(7, 10).toDF("clientnum"), ["clientnum"])
    plan = get_physical_plan(
        lookup.matching(datasets.RAW_CLIENTS.read(spark, small_data))
    )
    assert "GreaterThanOrEqual(clientnum,7), LessThanOrEqual(clientnum,9)" in plan


@pytest.mark.parametrize(
    "scan",
    [scans.header_names, scans.column_types, scans.misfit_values, scans.schema_drift],
)
def test_predicate_pushdown_does_not_duplicate_json_parsing(spark, small_data, scan):
    files_df = datasets.JSON_ARCHIVE.read(spark, small_data)
    assert get_physical_plan(scan(BANK_JSON, files_df)).count("from_json(") == len(
        LAYOUTS
    )


def test_json_is_decoded_inside_the_jvm(spark, small_data):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(decode_json(datasets.JSON_ARCHIVE.read(spark, small_data))),
    )


@pytest.mark.parametrize("name", ["top_products_by_country", "retention_call_list"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(get_named_queries()[name](spark, small_data)),
    )
