"""Compare the risk rule's two inputs with four other behavioural features as predictors of churn."""

import math

from pyspark.sql import DataFrame

from decant.models.fitting import (
    filter_complete_records,
    fit_churn_regression,
    compute_scales,
)
from decant.session import create_small_dataframe

FEATURES = (
    "avg_utilization_ratio",
    "months_inactive_12_mon",
    "contacts_count_12_mon",
    "total_relationship_count",
    "total_trans_ct",
    "total_ct_chng_q4_q1",
)

_SCHEMA = "term string, odds_ratio double, record_count bigint"


def compute_churn_odds_ratios(clients: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Compute the churn odds ratio for an increase of one standard deviation in each feature.

    The ``intercept`` row holds the odds for an average client. Only complete records are used, and the
    result is empty unless they include both churned and retained clients.
    """
    records = filter_complete_records(clients, FEATURES)
    count, (label_scale, *scales) = compute_scales(records, ["is_churned", *FEATURES])
    if not label_scale.deviation:
        return create_small_dataframe(clients.sparkSession, [], _SCHEMA)
    intercept, weights = fit_churn_regression(
        records, [s.standardized() for s in scales], penalty, tolerance=1e-12
    )
    terms = zip(("intercept", *FEATURES), (intercept, *weights))
    return create_small_dataframe(
        clients.sparkSession,
        [(term, math.exp(coef), count) for term, coef in terms],
        _SCHEMA,
    )
