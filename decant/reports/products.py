"""Reports on product mix, top products by country and pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    year,
    zeroifnull,
)

from decant.functions.dates import month_start
from decant.functions.numbers import finite_or_null, sum_or_zero, try_number
from decant.functions.products import (
    ROAST_TYPES,
    UNKNOWN,
    split_product_code,
    line_amount,
    product_key,
    roast_type,
)
from decant.functions.text import category_label
from decant.operators.lookup import Lookup
from decant.operators.ordered import median_per_key, top_n_per_key
from decant.plans.curated import curate_sales, is_price_imputed


def product_mix(raw: DataFrame) -> DataFrame:
    """Return revenue by coffee type and size, pivoted by roast. Handles both compact and hyphenated codes."""
    sales_by_code = (
        curate_sales(raw, keep=["product_id"])
        .groupBy("coffee_type", "product_id")
        .agg(count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    # Both formats give the same type and price, so roast and size only need to be parsed once per code.
    code_parts = split_product_code(col("product_id"), "delimited")
    roast_aggs = (
        sum_or_zero(when(roast_type(code_parts.roast) == roast, col("sales"))).alias(
            f"{roast.lower()}_sales"
        )
        for roast in (*ROAST_TYPES.values(), UNKNOWN)
    )
    size = try_number(code_parts.size).alias("size")
    return sales_by_code.groupBy("coffee_type", size).agg(
        F.sum("lines").alias("line_count"), *roast_aggs
    )


def top_products_by_country(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by units sold, net of returns, per country and year."""
    product = product_key(col("product_id")).alias("product")
    totals = (
        curate_sales(
            raw,
            keep=[product, category_label(col("country")).alias("country"), "quantity"],
        )
        .filter("product != ''")
        .groupBy("country", year("order_date").alias("year"), "product")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    top_products = top_n_per_key(
        totals, ["country", "year"], [desc("units"), asc("product")], top_n
    )
    return top_products.select(
        "country", "year", "rank", "product", "units", "total_sales"
    )


def sales_bridge(raw: DataFrame) -> DataFrame:
    """Decompose each coffee type's month-over-month sales change into volume, price and range effects.

    Products with units sold in both months contribute a ``volume_effect``, at the prior month's mean price,
    and a ``price_effect``. All others make up the ``range_effect``. The three sum to the total change.
    Non-finite amounts are excluded, and only months in which the coffee type has sales are reported.
    """
    product = coalesce(product_key(col("product_id")), lit("")).alias("product")
    monthly_sales = (
        curate_sales(raw, keep=[product, "quantity"])
        .filter(finite_or_null(col("sales")).isNotNull())
        .groupBy(
            month_start(col("order_date")).alias("sold_in"), "coffee_type", "product"
        )
        .agg(expr("sum(double(quantity)) AS units"), F.sum("sales").alias("sales"))
    )
    month_over_month = (
        monthly_sales.withColumn(
            "month", explode(array("sold_in", add_months("sold_in", 1)))
        )
        .groupBy("month", "coffee_type", "product")
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE sold_in = month) AS {name}")
                for name in ("units", "sales")
            ),
            *(
                expr(f"sum({name}) FILTER (WHERE sold_in < month) AS old_{name}")
                for name in ("units", "sales")
            ),
        )
        .withColumn(
            "at_old_price",
            expr(
                "if(units > 0 AND old_units > 0, units * (old_sales / old_units), NULL)"
            ),
        )
    )
    sales_change = zeroifnull("sales") - zeroifnull("old_sales")
    return (
        month_over_month.groupBy("month", "coffee_type")
        .agg(
            sum_or_zero("old_sales").alias("previous_sales"),
            sum_or_zero(expr("at_old_price - old_sales")).alias("volume_effect"),
            sum_or_zero(expr("sales - at_old_price")).alias("price_effect"),
            sum_or_zero(when(isnull("at_old_price"), sales_change)).alias(
                "range_effect"
            ),
            F.sum("sales").alias("total_sales"),
        )
        .filter("total_sales IS NOT NULL")
    )


def impute_prices_from_history(raw: DataFrame) -> DataFrame:
    """Return the sales lines with missing prices forward-filled from each product's price history.

    The imputed price is the median of the product's positive prices on the latest day that has any, on or
    before the line's date. Without such a day, the fixed fallback price is used. The window runs over daily
    aggregates, so high-volume products do not skew it.
    """
    sales = curate_sales(
        raw, keep=["product_id", "quantity", is_price_imputed()]
    ).select(
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "price_imputed",
    )
    priced = sales.filter("NOT price_imputed")
    unpriced = sales.filter("price_imputed")
    join_keys = ["product_id", "order_date"]

    valid_prices = priced.filter(
        isnotnull("product_id") & (finite_or_null(col("unit_price")) > 0)
    )
    keys_to_impute = unpriced.select(
        *join_keys, lit(True).alias("is_wanted")
    ).distinct()
    window = Window.partitionBy("product_id").orderBy("order_date")
    last_prices = (
        median_per_key(valid_prices, join_keys, "unit_price")
        .unionByName(keys_to_impute, allowMissingColumns=True)
        .withColumn(
            "last_price",
            max_by("median", when(isnotnull("median"), col("order_date"))).over(window),
        )
        .filter("is_wanted AND last_price IS NOT NULL")
        .select(*join_keys, "last_price")
    )
    lines = priced.unionByName(
        Lookup(last_prices, join_keys).attach(unpriced), allowMissingColumns=True
    )
    price = coalesce("last_price", "unit_price")
    source = (
        when(~col("price_imputed"), "given")
        .when(isnull("last_price"), "fallback")
        .otherwise("history")
    )
    return lines.select(
        "order_id",
        "order_date",
        "product_id",
        price.alias("unit_price"),
        source.alias("price_source"),
        line_amount(price, col("quantity")).alias("sales"),
    )
