"""Model unit price as a product's base price times a market factor for the country and year.

Both factors are medians, so they are robust to discounts and prices entered 100 times too high. Unseen
products use the fixed fallback as their base price, and unseen countries or years get a market factor of 1.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    rint,
    trim,
    year,
    zeroifnull,
)

from decant.functions.numbers import finite_or_null, nan_to_null
from decant.functions.products import split_product_code, fallback_price, product_key
from decant.functions.text import ascii_upper, category_label
from decant.operators.columns import filter_not_null
from decant.operators.lookup import Lookup
from decant.plans.curated import SALES_KEYS
from decant.session import materialize
from decant.storage import Table, Warehouse

logger = logging.getLogger(__name__)

PRICE_MODEL = Table("business", "price_model")
PRICE_MODEL_QUALITY = Table("business", "price_model_quality")

_MARKET_COLUMNS = ("country", "year")

# Histogram bins per unit of log price. Binning bounds the memory needed to compute a median.
_STEPS = 1000


def is_held_out() -> Column:
    """Flag every fifth day of the month as holdout data, excluded from training and used for evaluation."""
    return dayofmonth("order_date") % 5 == 0


def train_and_estimate(warehouse: Warehouse, raw_sales: DataFrame) -> DataFrame:
    """Train and store the model, report its holdout error, and estimate the price of every sales line."""
    sales = filter_not_null(raw_sales, SALES_KEYS)
    model = warehouse.replace(
        PRICE_MODEL, train_price_model(sales.filter(~is_held_out()))
    )
    predictions = estimate_prices(model, sales).withColumn("held_out", is_held_out())
    logger.info(
        "On held-out lines: %s",
        warehouse.replace(PRICE_MODEL_QUALITY, evaluate_price_model(predictions))
        .first()
        .asDict(),
    )
    return predictions.select(
        "order_id",
        "order_date",
        "product_id",
        "given_price",
        "held_out",
        "estimated_price",
    )


def train_price_model(sales: DataFrame) -> DataFrame:
    """Fit a ``log_factor`` per product and per market (country and year) from sales with a positive price."""
    price = finite_or_null(col("unit_price"))
    histogram = materialize(
        _with_features(sales.filter(price > 0))
        .groupBy("product", *_MARKET_COLUMNS, rint(ln(price) * _STEPS).alias("step"))
        .count()
    )
    products = Lookup(
        histogram.groupBy("product").agg(expr("percentile(step, 0.5, count) AS usual")),
        ["product"],
    )
    markets = (
        products.matching(histogram)
        .groupBy(*_MARKET_COLUMNS)
        .agg(expr("percentile(step - usual, 0.5, count) AS usual"))
    )
    factors = products.table.unionByName(markets, allowMissingColumns=True)
    return factors.select(
        "product", *_MARKET_COLUMNS, (col("usual") / _STEPS).alias("log_factor")
    )


def estimate_prices(model: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each sales line's ``given_price`` and an ``estimated_price`` rounded to the cent (minimum 0.01)."""
    products = model.filter("product IS NOT NULL").selectExpr(
        "product", "log_factor AS product_factor"
    )
    markets = model.filter("product IS NULL").selectExpr(
        *_MARKET_COLUMNS, "log_factor AS market_factor"
    )
    features = _with_features(
        sales.select("order_id", "order_date", "product_id", "country", "unit_price")
    )
    sales_with_factors = Lookup(markets, _MARKET_COLUMNS).attach(
        Lookup(products, ["product"]).attach(features)
    )

    fallback = fallback_price(split_product_code(col("product")).type)
    log_price = coalesce("product_factor", ln(fallback)) + zeroifnull("market_factor")
    cents = greatest(rint(exp(least(log_price, lit(700))) * 100), lit(1))
    return sales_with_factors.select(
        "order_id",
        "order_date",
        "product_id",
        nan_to_null(col("unit_price")).alias("given_price"),
        (cents / 100).alias("estimated_price"),
    )


def evaluate_price_model(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and the fallback on holdout rows with a positive price."""
    actual = col("given_price")
    fallback = fallback_price(split_product_code(col("product_id")).type)
    return predictions.filter(col("held_out") & (finite_or_null(actual) > 0)).agg(
        count("*").alias("held_out_lines"),
        percentile_approx(F.abs(actual - col("estimated_price")), 0.5).alias(
            "model_error"
        ),
        percentile_approx(F.abs(actual - fallback), 0.5).alias("fallback_error"),
    )


def _with_features(sales: DataFrame) -> DataFrame:
    """Add the model's feature columns, normalising hyphens, case and padding in product codes."""
    product = coalesce(ascii_upper(trim(product_key(col("product_id")))), lit(""))
    return sales.withColumns(
        {
            "product": product,
            "country": category_label(col("country")),
            "year": year("order_date"),
        }
    )
