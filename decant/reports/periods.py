"""Time series reports on curated sales, aggregated by day or month before any window function is applied."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dayofweek,
    explode,
    isnotnull,
    last_day,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from decant.functions.dates import iso_month, iso_year, month_number, month_start
from decant.functions.numbers import sum_or_zero
from decant.functions.products import COFFEE_TYPES, UNKNOWN
from decant.plans.business import REPORT_KEYS, daily_sales_report

ALL = "ALL"


def expand_grouping_sets(df: DataFrame, periods: Sequence[Column]) -> DataFrame:
    """Replicate each row for every combination of ``period`` (given or ``ALL``) and ``coffee_type`` (own or ``ALL``)."""
    return df.withColumn("period", explode(array(*periods, lit(ALL)))).withColumn(
        "coffee_type", explode(array("coffee_type", lit(ALL)))
    )


def rollup_sales(sales: DataFrame) -> DataFrame:
    """Roll up the sales report's measures by month, quarter, year and overall, per coffee type and across types."""
    month = col("month")
    quarter = concat(iso_year(month), lit("-Q"), F.quarter(month))
    monthly = sales.groupBy(
        month_start(col("order_date")).alias("month"), "coffee_type"
    ).agg(
        F.sum("sales").alias("sales"),
        count("*").alias("lines"),
        F.sum("unit_price").alias("prices"),
    )
    return (
        expand_grouping_sets(monthly, [iso_month(month), quarter, iso_year(month)])
        .groupBy("period", "coffee_type")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("lines").alias("transaction_count"),
            (F.sum("prices") / F.sum("lines")).alias("avg_price"),
        )
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily sales and running totals per coffee type, zero-filling missing days in months that have sales."""
    map_entry = struct(struct(*REPORT_KEYS), struct("transaction_count", "total_sales"))
    monthly = (
        daily_sales_report(sales)
        .groupBy(month_start(col("order_date")).alias("month"))
        .agg(map_from_entries(collect_list(map_entry)).alias("days"))
    )
    date_spine = (
        monthly.withColumn("order_date", explode(sequence("month", last_day("month"))))
        .withColumn("coffee_type", explode(lit([*COFFEE_TYPES.values(), UNKNOWN])))
        .select(
            *REPORT_KEYS,
            "month",
            try_element_at("days", struct(*REPORT_KEYS)).alias("day"),
        )
    )
    type_window = Window.partitionBy("coffee_type")
    rolling_7d_window = type_window.orderBy(unix_date("order_date")).rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy("coffee_type", "month").orderBy(
        "order_date"
    )
    return (
        date_spine.withColumn("type_occurs", count("day").over(type_window) > 0)
        .filter("type_occurs")
        .select(
            *REPORT_KEYS,
            zeroifnull("day.transaction_count").alias("transaction_count"),
            zeroifnull("day.total_sales").alias("total_sales"),
            coalesce(F.sum("day.total_sales").over(rolling_7d_window), lit(0.0)).alias(
                "sales_7d"
            ),
            coalesce(
                F.sum("day.total_sales").over(month_to_date_window), lit(0.0)
            ).alias("month_to_date"),
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly sales per coffee type, with share of month, month-over-month and year-over-year ratios.

    A ratio is null if its denominator is missing or rounds to 0.00. Missing months are never forward-filled.
    """
    type_window = Window.partitionBy("coffee_type").orderBy(month_number(col("month")))
    denominator_windows = {
        "share_of_month": Window.partitionBy("month"),
        "month_ratio": type_window.rangeBetween(-1, -1),
        "year_ratio": type_window.rangeBetween(-12, -12),
    }

    def ratio_to(denominator: Column) -> Column:
        return when(F.round(denominator, 2) != 0, col("total_sales") / denominator)

    return (
        sales.groupBy(month_start(col("order_date")).alias("month"), "coffee_type")
        .agg(sum_or_zero("sales").alias("total_sales"))
        .withColumns(
            {
                name: ratio_to(F.sum("total_sales").over(window))
                for name, window in denominator_windows.items()
            }
        )
    )


def daily_outliers(
    sales: DataFrame, lookback_weeks: int = 8, min_days: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return days when a coffee type's sales are above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the previous ``lookback_weeks`` weeks. It requires
    sales on at least ``min_days`` of those days.
    """
    weekday_window = (
        Window.partitionBy("coffee_type", dayofweek("order_date"))
        .orderBy(unix_date("order_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    total = col("total_sales")
    baseline = col("usual_sales")
    return (
        sales.groupBy(*REPORT_KEYS)
        .agg(F.round(sum_or_zero("sales"), 2).alias("total_sales"))
        .withColumns(
            {
                "usual_sales": percentile(total, 0.5).over(weekday_window),
                "days_compared": count(total).over(weekday_window).cast("int"),
            }
        )
        .withColumn(
            "direction",
            when(total > baseline * factor, "high").when(
                total < baseline / factor, "low"
            ),
        )
        .filter(
            (col("days_compared") >= min_days) & (baseline > 0) & isnotnull("direction")
        )
    )
