"""Forecast daily sales per coffee type one week ahead.

Each forecast is the product of three factors, all as of seven days earlier: day-of-week seasonality, the
sales level over the trailing four weeks, and the drift in that level over the same period last year. All
three are based on medians, so closures, spikes and pricing errors do not propagate into the forecast.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    dayofweek,
    explode,
    expr,
    greatest,
    lag,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from decant.functions.dates import date_literal
from decant.functions.numbers import finite_or_null
from decant.plans.business import REPORT_KEYS

HORIZON_DAYS = 7

_YEAR_DAYS = 364
_LEVEL_DAYS = 28
_MAX_DRIFT = 0.1


def forecast_daily_sales(
    sales: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return daily actual and forecast sales per coffee type in the curated ``sales`` for an inclusive date range.

    Each forecast uses only sales from at least a week earlier, so past dates can be backtested without leakage.
    """
    by_day = Window.partitionBy("coffee_type").orderBy("order_date")
    by_weekday = Window.partitionBy("coffee_type", dayofweek("order_date")).orderBy(
        "order_date"
    )

    def rolling_median(column: str, window: Window, num_rows: int) -> Column:
        return percentile(column, 0.5).over(window.rowsBetween(1 - num_rows, 0))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return finite_or_null(when(denominator > 0, numerator / denominator))

    actual = finite_or_null(col("actual_sales"))
    # The level represents the midpoint of its window, so it lags the forecast date by this many days.
    lag_days = _LEVEL_DAYS // 2 + HORIZON_DAYS
    drift = safe_divide(
        lag("level", _YEAR_DAYS - lag_days).over(by_day),
        lag("level", _YEAR_DAYS).over(by_day),
    )
    forecast = expr(
        f"weekday * level * least(greatest(nvl(drift, 1), 1 - {_MAX_DRIFT}), 1 + {_MAX_DRIFT})"
    )
    history_start = start_date - datetime.timedelta(days=2 * _YEAR_DAYS)
    return (
        _build_daily_series(sales, history_start, end_date)
        .withColumn(
            "share", safe_divide(actual, avg(actual).over(by_day.rowsBetween(-6, 0)))
        )
        .withColumn(
            "weekday",
            coalesce(rolling_median("share", by_weekday, _YEAR_DAYS // 7), lit(1.0)),
        )
        .withColumn("adjusted", safe_divide(actual, col("weekday")))
        .withColumn("level", rolling_median("adjusted", by_day, _LEVEL_DAYS))
        .withColumn("drift", drift)
        .withColumn(
            "forecast_sales",
            greatest(
                lag(finite_or_null(forecast), HORIZON_DAYS).over(by_day), lit(0.0)
            ),
        )
        .filter(col("order_date") >= date_literal(start_date))
        .select(*REPORT_KEYS, "actual_sales", "forecast_sales")
    )


def _build_daily_series(
    sales: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Build a zero-filled daily ``actual_sales`` series per coffee type, even if it only sold outside the range."""
    start = date_literal(start_date)
    end = date_literal(end_date)
    entry_in_range = when(
        col("order_date").between(start, end), struct("order_date", "total")
    )
    return (
        sales.groupBy(*REPORT_KEYS)
        .agg(F.sum("sales").alias("total"))
        .groupBy("coffee_type")
        .agg(map_from_entries(collect_list(entry_in_range)).alias("totals"))
        .withColumn("order_date", explode(sequence(start, end)))
        .select(
            *REPORT_KEYS,
            zeroifnull(try_element_at("totals", "order_date")).alias("actual_sales"),
        )
    )
