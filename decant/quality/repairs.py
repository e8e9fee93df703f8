"""Suggested repairs inferred from the sales data, for manual review and reloading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from decant.functions.numbers import finite_or_null
from decant.functions.products import product_key
from decant.operators.columns import filter_not_null
from decant.operators.lookup import Lookup
from decant.operators.ordered import median_per_key
from decant.plans.curated import SALES_KEYS

_REPAIR_OUTCOME_SQL = """
    CASE WHEN first_date = last_date THEN 'repaired' WHEN first_date < last_date THEN 'dates_differ'
    ELSE 'no_dated_line' END"""


def repair_order_dates(raw: DataFrame) -> DataFrame:
    """Return the order lines that curation drops for a missing date, each with a repair ``outcome``.

    If all dated lines of the order share one date, it is filled in and the outcome is ``repaired``.
    Otherwise the outcome is ``dates_differ`` or ``no_dated_line``.
    """
    undated = raw.filter("order_id != '' AND order_date IS NULL")
    affected_orders = Lookup(undated.select("order_id").distinct(), ["order_id"])
    date_ranges = (
        affected_orders.matching(filter_not_null(raw, SALES_KEYS).select(*SALES_KEYS))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    return (
        Lookup(date_ranges, ["order_id"])
        .attach(undated)
        .withColumn("order_date", expr("if(first_date = last_date, first_date, NULL)"))
        .selectExpr(*raw.columns, f"{_REPAIR_OUTCOME_SQL} AS outcome")
    )


def find_price_outliers(raw: DataFrame, factor: float = 20.0) -> DataFrame:
    """Return lines priced at ``factor`` or more times the product's median, e.g. cents entered as whole units.

    ``overstated_sales`` is the line's reported amount minus its amount at the median price.
    """
    priced_lines = (
        filter_not_null(raw, SALES_KEYS)
        .select(
            *SALES_KEYS,
            "product_id",
            "quantity",
            "unit_price",
            product_key(col("product_id")).alias("product"),
        )
        .filter((col("product") != "") & (finite_or_null(col("unit_price")) > 0))
    )
    median_prices = median_per_key(
        priced_lines, ["product"], "unit_price"
    ).withColumnRenamed("median", "usual_price")
    return (
        Lookup(median_prices, ["product"])
        .matching(priced_lines)
        .filter(col("unit_price") >= col("usual_price") * factor)
        .selectExpr(
            "* EXCEPT (product)",
            "(unit_price - usual_price) * quantity AS overstated_sales",
        )
    )
