"""Named queries that run the models on a directory of datasets (see :mod:`decant.sources.datasets`)."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from decant.models import prices, scorecard, segments
from decant.models.churn_weights import compute_churn_odds_ratios
from decant.models.forecast import HORIZON_DAYS, forecast_daily_sales
from decant.models.risk_rules import learn_risk_rules
from decant.plans.curated import curate_clients, curate_sales
from decant.sources.datasets import RAW_CLIENTS, RAW_SALES
from decant.storage import Warehouse


def churn_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn odds ratios for the risk rule's two inputs and four other behavioural features."""
    return compute_churn_odds_ratios(_load_curated_clients(spark, data_dir))


def learned_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn two-condition churn rules as candidates to replace the manually set thresholds."""
    return learn_risk_rules(_load_curated_clients(spark, data_dir))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability for every client record."""
    scored = scorecard.train_and_score(
        Warehouse.scratch(spark), _load_curated_clients(spark, data_dir)
    )
    return scored.select("clientnum", "is_churned", "held_out", "churn_probability")


def churn_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that most increase each client's predicted churn probability, for retention staff."""
    clients = _load_curated_clients(spark, data_dir)
    return scorecard.get_top_risk_reasons(
        scorecard.train_scorecard(clients.filter(~scorecard.is_holdout())), clients
    )


def bank_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client records into five segments by card usage."""
    warehouse = Warehouse.scratch(spark)
    clients = _load_curated_clients(spark, data_dir)
    segments.fit_segments(warehouse, clients)
    return segments.assign_segments(
        warehouse, clients.select("clientnum", *segments.FEATURES)
    )


def unit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price of every sales line from its product, country and year."""
    return prices.train_and_estimate(
        Warehouse.scratch(spark), RAW_SALES.read(spark, data_dir)
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast sales per coffee type one week ahead, for every day of ``year`` and the following week."""
    sales = curate_sales(RAW_SALES.read(spark, data_dir))
    return forecast_daily_sales(
        sales, datetime.date(year, 1, 1), datetime.date(year + 1, 1, HORIZON_DAYS)
    )


def _load_curated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_clients(RAW_CLIENTS.read(spark, data_dir))
