"""Tests that estimates stay within their error bounds and product pair counts are exact for any large-order threshold."""

from bisect import bisect_left, bisect_right

import pytest

from decant.reports import queries
from decant.reports.baskets import products_bought_together
from decant.sources.datasets import RAW_SALES
from decant.sqlfiles import expand_includes, load_sql
from tests.builders import parse_date, write_datasets
from tests.compare import assert_matches_sql, connect_duckdb, collect_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_includes(statement)).fetchall()


def assert_quantiles(
    rows: list[tuple], groups: list[tuple], percentiles: set[int]
) -> None:
    """Assert that each estimate is a value in its group, with a rank error of at most 0.2% plus one row."""
    sorted_values_by_key = {tuple(key): values for *key, values in groups}
    assert sorted(row[:-2] for row in rows) == sorted(
        (*key, percentile) for key in sorted_values_by_key for percentile in percentiles
    )
    for *key, percentile, count, estimate in rows:
        values = sorted_values_by_key[tuple(key)]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_order_value_quantiles(spark, data):
    statement = """
        SELECT month, list(value ORDER BY value) FROM (
            SELECT date_trunc('month', min(order_date))::DATE AS month, sum(amount) FILTER (isfinite(amount)) AS value
            FROM ({{ priced_lines }}) GROUP BY order_id
        ) WHERE value IS NOT NULL GROUP BY month
    """
    estimates = collect_rows(queries.approx_order_value_quantiles(spark, data))
    assert_quantiles(estimates, run_exact_query(data, statement), {25, 50, 75, 90, 99})


def test_client_measure_quantiles(spark, data):
    statement = """
        SELECT measure, is_churned, list(value ORDER BY value)
        FROM ({{ measure_values }}) WHERE isfinite(value) GROUP BY ALL
    """
    assert_quantiles(
        collect_rows(queries.approx_bank_quantiles(spark, data)),
        run_exact_query(data, statement),
        {1, 25, 50, 75, 99},
    )


def test_distinct_buyers_and_orders(spark, data):
    statement = """
        SELECT period, of_type, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM ({{ priced_lines }}),
            unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'ALL']) periods(period),
            unnest([type_name, 'ALL']) types(of_type)
        GROUP BY ALL
    """
    approx_rows = sorted(collect_rows(queries.approx_distinct_buyers(spark, data)))
    exact_rows = sorted(run_exact_query(data, statement))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[3:], exact_row[3:])
        )


def test_distinct_buyers_counts_empty_id_but_not_null(spark, tmp_path):
    lines = [
        {"order_id": "", "order_date": parse_date("2024-01-01"), "customer_id": buyer}
        for buyer in ("", None)
    ]
    estimates_df = queries.approx_distinct_buyers(
        spark, write_datasets(tmp_path, coffee_sales_raw=lines)
    )
    assert ("ALL", "ALL", 2, 1, 1) in collect_rows(estimates_df)


def test_heavy_buyers(spark, data):
    statement = "SELECT customer_id, count(*) FROM ({{ priced_lines }}) WHERE customer_id IS NOT NULL GROUP BY ALL"
    line_counts = dict(run_exact_query(data, statement))
    total = sum(line_counts.values())
    heavy_hitters = collect_rows(queries.approx_heavy_buyers(spark, data))
    assert {
        buyer for buyer, count in line_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for buyer, estimate, total_lines in heavy_hitters:
        assert total_lines == total
        assert line_counts[buyer] >= 0.004 * total
        assert abs(estimate - line_counts[buyer]) <= 0.001 * total


@pytest.mark.parametrize("large_order_lines", [0, 4])
def test_product_pairs_are_independent_of_large_order_threshold(
    spark, small_data, large_order_lines
):
    pairs_df = products_bought_together(
        RAW_SALES.read(spark, small_data), large_order_lines
    )
    assert_matches_sql(pairs_df, load_sql("products_bought_together"), small_data)


def test_large_order_is_not_exploded_into_all_pairs(spark):
    large_order_df = spark.range(100_000).selectExpr(
        "'tab' AS order_id", "string(id) AS product_id"
    )
    small_order_df = spark.range(7, 9).selectExpr("'ordinary'", "string(id)")
    pairs_df = products_bought_together(
        large_order_df.union(small_order_df).selectExpr(
            "*", "DATE '2024-01-01' AS order_date"
        )
    )
    assert collect_rows(pairs_df) == [("7", "8", 2, 2, 2, 1.0)]
