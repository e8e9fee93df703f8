"""Named report queries over a dataset directory (see :mod:`decant.sources.datasets`)."""

from pyspark.sql import DataFrame, SparkSession

from decant.operators.correlation import pairwise_correlations
from decant.plans.curated import curate_clients, curate_sales
from decant.reports import (
    baskets,
    buyers,
    churn,
    estimates,
    identity,
    periods,
    products,
)
from decant.schemas import CLIENT_MEASURES
from decant.sources.datasets import RAW_CLIENTS, RAW_SALES
from decant.storage import Warehouse


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales measures by month, quarter, year and overall, per coffee type and across types."""
    return periods.rollup_sales(_sales(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per coffee type, with rolling seven-day and month-to-date totals."""
    return periods.daily_trend(_sales(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coffee type's monthly sales month over month, year over year and against all types."""
    return periods.monthly_growth(_sales(spark, data_dir))


def monthly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each coffee type's month-over-month sales change into volume, price and product range effects."""
    return products.sales_bridge(RAW_SALES.read(spark, data_dir))


def daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose sales are outliers for their weekday, e.g. due to duplicate loads or pricing errors."""
    return periods.daily_outliers(_sales(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by coffee type and size, pivoted by roast."""
    return products.product_mix(RAW_SALES.read(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and year."""
    return products.top_products_by_country(RAW_SALES.read(spark, data_dir))


def price_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with missing prices imputed from the product's last known price."""
    return products.impute_prices_from_history(RAW_SALES.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear in the same orders and compute their lift."""
    return baskets.products_bought_together(RAW_SALES.read(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales lines to the order level."""
    return buyers.order_totals(RAW_SALES.read(spark, data_dir))


def sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the date of the buyer's latest prior purchase of that product, if any."""
    return buyers.match_returns_to_purchases(RAW_SALES.read(spark, data_dir))


def buyer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical name, email and country for each buyer from the variants on their sales lines."""
    return buyers.build_buyer_directory(RAW_SALES.read(spark, data_dir))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(_sales(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return buyers.cohort_retention(_sales(spark, data_dir))


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer accounts linked by shared email addresses, directly or transitively."""
    return identity.resolve_identities(RAW_SALES.read(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn and high-risk counts by demographic and card segment."""
    return churn.summarize_by_segment(_clients(spark, data_dir))


def churn_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by decile of each numeric client measure."""
    return churn.summarize_by_decile(_clients(spark, data_dir))


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric client measures and the churn flag."""
    return pairwise_correlations(
        _clients(spark, data_dir), [*CLIENT_MEASURES, "is_churned"]
    )


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per risk level: the share of clients retained after each month on book."""
    return churn.estimate_survival(_clients(spark, data_dir))


def risk_tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three risk levels against actual churn."""
    return churn.tier_accuracy(_clients(spark, data_dir))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the high-risk rule over a grid of its two thresholds."""
    return churn.threshold_sweep(_clients(spark, data_dir))


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-spending high-risk clients who have not churned, per card category."""
    return churn.build_retention_call_list(_clients(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per period and coffee type from persisted daily sketches."""
    sketches = estimates.build_daily_sketches(_sales(spark, data_dir))
    return estimates.estimate_distinct_buyers(
        Warehouse.scratch(spark).replace(estimates.DAILY_SKETCHES, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other percentiles of order value for each month."""
    return estimates.order_value_quantiles(_sales(spark, data_dir))


def approx_bank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric client measure for retained and churned clients."""
    return estimates.measure_quantiles(_clients(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyer accounts with at least 0.5% of all sales lines."""
    return estimates.find_frequent_buyers(_sales(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_sales(RAW_SALES.read(spark, data_dir))


def _clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_clients(RAW_CLIENTS.read(spark, data_dir))
