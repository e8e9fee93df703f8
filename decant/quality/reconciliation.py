"""Reconciliation of sales line counts and amounts across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    when,
)

from decant.functions.dates import iso_month, month_start
from decant.functions.numbers import finite_or_null, sum_or_zero
from decant.plans.branches import SALES_PIPELINE
from decant.plans.curated import AMOUNT_TOLERANCE, drop_reason
from decant.plans.refresh import read_raw_with_changes
from decant.session import materialize_with_metrics
from decant.storage import Warehouse

_METRIC_COLUMNS = (
    "raw_lines",
    "dropped_lines",
    "curated_lines",
    "reported_lines",
    "curated_sales",
    "reported_sales",
)

# Floating-point sums depend on summation order, so allow this error relative to the sum of absolute amounts.
_SUM_TOLERANCE = 1e-12


class ReconciliationError(RuntimeError):
    """Raised when the layers do not reconcile. ``figures`` holds the full comparison."""

    def __init__(self, months: str, figures: DataFrame) -> None:
        super().__init__(f"The raw, curated and business layers disagree for {months}.")
        self.figures = figures


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return monthly line counts and sales, computed independently from the raw table, curated table and view.

    Raises :class:`ReconciliationError` unless every raw line is either dropped or curated and the view
    matches the curated table. Merged corrections count as raw lines.
    """
    month = month_start(col("order_date")).alias("month")
    raw = read_raw_with_changes(warehouse, SALES_PIPELINE).select(
        month,
        lit(1).alias("raw_lines"),
        drop_reason().isNotNull().cast("int").alias("dropped_lines"),
    )
    curated = warehouse.read(SALES_PIPELINE.curated).select(
        month, lit(1).alias("curated_lines"), col("sales").alias("curated_sales")
    )
    reported = warehouse.read(SALES_PIPELINE.view).select(
        month,
        col("transaction_count").alias("reported_lines"),
        col("total_sales").alias("reported_sales"),
    )
    monthly_totals = (
        raw.unionByName(curated, allowMissingColumns=True)
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS),
            sum_or_zero(finite_or_null(F.abs("curated_sales"))).alias("turnover"),
        )
        .withColumn("month", coalesce(iso_month(col("month")), lit("undated")))
    )
    is_reconciled = expr(
        "raw_lines = dropped_lines + curated_lines AND curated_lines = reported_lines AND ("
        "curated_sales = reported_sales OR "
        f"abs(curated_sales - reported_sales) <= {AMOUNT_TOLERANCE} + turnover * {_SUM_TOLERANCE})"
    )
    mismatched_months = array_join(
        sort_array(collect_list(when(~is_reconciled, col("month")))), ", "
    )
    monthly_totals, metrics = materialize_with_metrics(
        monthly_totals, months=mismatched_months
    )
    monthly_totals = monthly_totals.drop("turnover")
    if metrics["months"]:
        raise ReconciliationError(metrics["months"], monthly_totals)
    return monthly_totals
