"""Shared training helpers for filtering complete records, scaling features and fitting a logistic regression."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


class Scale(NamedTuple):
    """A column's mean and population standard deviation. ``deviation`` is 0 for a constant column."""

    column: str
    mean: float
    deviation: float

    def standardized(self) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        return (
            (col(self.column) - self.mean) / self.deviation
            if self.deviation
            else lit(0.0)
        )


def filter_complete_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null and finite."""
    return df.filter(
        " AND ".join(f"abs(double({name})) < double('Infinity')" for name in columns)
    )


def compute_scales(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[Scale]]:
    """Return the row count and the scaling statistics for each column."""
    agg_exprs = (
        f"(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in columns
    )
    count, *stats = df.selectExpr("count(*)", *agg_exprs).first()
    scales = [
        Scale(name, mean or 0.0, stddev) for name, (mean, stddev) in zip(columns, stats)
    ]
    if overflow_columns := [
        scale.column for scale in scales if not math.isfinite(scale.deviation)
    ]:
        raise OverflowError(
            f"These columns hold values too large to scale: {overflow_columns}"
        )
    return count, scales


def assemble_features(features: Sequence[Column]) -> Column:
    """Build the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(array(*features)).alias("features")


def fit_churn_regression(
    clients: DataFrame, features: Sequence[Column], penalty: float, tolerance: float
) -> tuple[float, list[float]]:
    """Fit an L2-regularised logistic regression and return its intercept and coefficients.

    The objective is the mean log loss plus ``penalty`` times the sum of squared coefficients.
    """
    estimator = LogisticRegression(
        labelCol="is_churned",
        regParam=2 * penalty,
        standardization=False,
        tol=tolerance,
        maxIter=200,
    )
    model = estimator.fit(clients.select("is_churned", assemble_features(features)))
    return model.intercept, model.coefficients.toArray().tolist()
