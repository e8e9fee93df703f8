"""Approximate aggregations over curated data using sketches (mergeable summaries of bounded size)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from decant.functions.dates import iso_month, iso_year, month_start
from decant.functions.numbers import finite_or_null
from decant.plans.business import REPORT_KEYS
from decant.reports.churn import unpivot_measures
from decant.reports.periods import expand_grouping_sets
from decant.storage import Table

DAILY_SKETCHES = Table("business", "daily_buyer_sketches")

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of distinct ``buyers`` and ``orders`` per day and coffee type."""

    def build_sketch(column_name: str) -> Column:
        # Hash the IDs first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(column_name), xxhash64(column_name)), _SKETCH_BITS
        )

    return sales.groupBy(*REPORT_KEYS).agg(
        count("*").alias("line_count"),
        build_sketch("customer_id").alias("buyers"),
        build_sketch("order_id").alias("orders"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders by month, year and overall, using only :func:`build_daily_sketches` output."""
    merge_aggs = [
        F.sum("line_count").alias("line_count"),
        *(hll_union_agg(c).alias(c) for c in ("buyers", "orders")),
    ]
    monthly = sketches.groupBy(
        month_start(col("order_date")).alias("month"), "coffee_type"
    ).agg(*merge_aggs)
    return (
        expand_grouping_sets(monthly, [iso_month(col("month")), iso_year(col("month"))])
        .groupBy("period", "coffee_type")
        .agg(*merge_aggs)
        .select(
            "period",
            "coffee_type",
            "line_count",
            hll_sketch_estimate("buyers").alias("buyer_estimate"),
            hll_sketch_estimate("orders").alias("order_estimate"),
        )
    )


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles, grouped by the month of each order's earliest line."""
    orders = (
        sales.groupBy("order_id")
        .agg(
            month_start(F.min("order_date")).alias("month"),
            F.sum(finite_or_null(col("sales"))).alias("value"),
        )
        .filter("value IS NOT NULL")
    )
    return _approx_quantiles(orders, ["month"], percentiles).toDF(
        "month", "pct", "order_count", "order_value"
    )


def measure_quantiles(
    clients: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each numeric measure, separately for retained and churned clients."""
    values = unpivot_measures(clients).filter(finite_or_null(col("value")).isNotNull())
    return _approx_quantiles(values, ["measure", "is_churned"], percentiles)


def find_frequent_buyers(
    sales: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all buyers with at least ``min_share`` of the lines, and none below ``min_share - tolerance``.

    Uses a single-pass frequent-items sketch whose error is under half the tolerance. No lines are shuffled.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = math.ceil(10 / tolerance)
    return (
        sales.filter("customer_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS buyers",
            "count(*) AS total_lines",
        )
        .selectExpr("inline(buyers) AS (customer_id, line_estimate)", "total_lines")
        .filter(
            col("line_estimate") >= col("total_lines") * (min_share - tolerance / 2)
        )
    )


def _approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select("*", explode("at").alias("pct", "estimate"))
        .select(*keys, "pct", "value_count", "estimate")
    )
