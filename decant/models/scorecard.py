"""A churn scorecard: each numeric measure contributes points, which sum to the log odds of churn.

Measures are binned by quantile. A bin's points are its weight of evidence (WoE), scaled by a logistic
regression so that correlated measures are not double-counted. The model captures nonlinear effects, is
robust to outliers and missing values, and makes every score explainable. Gender and the other categorical
features are not used.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, get, lit

from decant.functions.churn import RISK_LEVELS, risk_level
from decant.functions.rules import sql_literal
from decant.models.fitting import fit_churn_regression
from decant.reports.churn import churn_counts
from decant.schemas import CLIENT_MEASURES
from decant.session import create_small_dataframe
from decant.storage import Table, Warehouse

logger = logging.getLogger(__name__)

SCORECARD = Table("business", "churn_scorecard")
SCORECARD_QUALITY = Table("business", "churn_scorecard_quality")

_INTERCEPT_LABEL = "(base)"
_NUM_BINS = 10

# Smoothing prior: each bin's churn rate is shrunk towards the overall rate by this many pseudo-records.
_PRIOR_RECORDS = 20

ValuesByMeasure = Mapping[str, Sequence[float]]


def is_holdout() -> Column:
    """Return a predicate for the 20% of clients held out from training for evaluation."""
    return expr("nvl(clientnum % 5 = 0, false)")


@dataclass(frozen=True)
class Scorecard:
    """The baseline log odds of churn for an average client, with each measure's bin edges and points.

    Each measure's points are ordered by bin: values below the first edge, one bin starting at each edge,
    and a final bin for null and NaN.
    """

    base: float
    cuts: ValuesByMeasure
    points: ValuesByMeasure

    @classmethod
    def load(cls, warehouse: Warehouse) -> "Scorecard":
        """Load the stored scorecard. It has at most a dozen rows per measure, so it is safe to collect."""
        stored_rows = sorted(warehouse.read(SCORECARD).collect())
        bins = {
            measure: list(rows)
            for measure, rows in groupby(stored_rows, lambda row: row.measure)
        }
        return cls(
            base=bins[_INTERCEPT_LABEL][0].points,
            cuts={
                measure: [row.lower_bound for row in bins[measure][1:-1]]
                for measure in CLIENT_MEASURES
            },
            points={
                measure: [row.points for row in bins[measure]]
                for measure in CLIENT_MEASURES
            },
        )

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the stored scorecard with this one."""
        rows = [
            (measure, bin_index, lower_bound, self.points[measure][bin_index])
            for measure, edges in self.cuts.items()
            for bin_index, lower_bound in enumerate([-math.inf, *edges, None])
        ]
        schema = "measure string, range_no int, lower_bound double, points double"
        warehouse.replace(
            SCORECARD,
            create_small_dataframe(
                warehouse.spark, [(_INTERCEPT_LABEL, 0, None, self.base), *rows], schema
            ),
        )

    def score(self, clients: DataFrame) -> DataFrame:
        """Add ``<measure>_points`` for each measure, and the record's ``churn_probability``."""
        points_exprs = (
            f"array({', '.join(map(sql_literal, values))})[int({measure}_range)] AS {measure}_points"
            for measure, values in self.points.items()
        )
        log_odds = " + ".join(
            [sql_literal(self.base), *(f"{measure}_points" for measure in self.points)]
        )
        with_points = _with_bins(clients, self.cuts).selectExpr(
            *clients.columns, *points_exprs
        )
        return with_points.withColumn(
            "churn_probability", expr(f"1 / (1 + exp(-({log_odds})))")
        )


def train_and_score(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Train and store a scorecard, report its holdout metrics, and score all records with the stored model."""
    train_scorecard(clients.filter(~is_holdout())).store(warehouse)
    scored = (
        Scorecard.load(warehouse).score(clients).withColumn("held_out", is_holdout())
    )
    for metrics in warehouse.replace(
        SCORECARD_QUALITY, evaluate_scorecard(scored)
    ).collect():
        logger.info("On held-out records: %s", metrics.asDict())
    return scored


def train_scorecard(clients: DataFrame) -> Scorecard:
    """Train a scorecard on curated client records."""
    record_count, churned_count, bin_edges = _compute_totals_and_bin_edges(clients)
    base_rate = (churned_count + 0.5) / (record_count + 1)
    woe = {measure: [0.0] * (len(bin_edges[measure]) + 2) for measure in bin_edges}
    if churned_count in (0, record_count):
        return Scorecard(_log_odds(base_rate), bin_edges, woe)

    for measure, bin_index, bin_record_count, bin_churned_count in _count_by_bin(
        clients, bin_edges
    ).collect():
        smoothed_rate = (bin_churned_count + _PRIOR_RECORDS * base_rate) / (
            bin_record_count + _PRIOR_RECORDS
        )
        woe[measure][bin_index] = _log_odds(smoothed_rate) - _log_odds(base_rate)
    features = [col(f"{measure}_points") for measure in woe]
    woe_encoded = Scorecard(0.0, bin_edges, woe).score(clients)
    intercept, weights = fit_churn_regression(
        woe_encoded, features, penalty=10 / record_count, tolerance=1e-4
    )
    points = {
        measure: [weight * value for value in woe[measure]]
        for measure, weight in zip(woe, weights)
    }
    return Scorecard(intercept, bin_edges, points)


def evaluate_scorecard(scored: DataFrame) -> DataFrame:
    """Evaluate the scorecard, the fixed risk levels and the base rate as churn predictors on the holdout set.

    ROC AUC is computed from a histogram of the probabilities with a bin width of 0.0001.
    """
    base_rate = scored.filter("NOT held_out").agg(avg("is_churned")).scalar()
    predictors = {
        "scorecard": col("churn_probability"),
        "fixed_levels": -array_position(lit(list(RISK_LEVELS)), risk_level()).cast(
            "double"
        ),
        "base_rate": base_rate,
    }
    histogram = (
        scored.filter("held_out")
        .withColumns(predictors)
        .unpivot("is_churned", list(predictors), "predictor", "score")
        .groupBy("predictor", expr("rint(score * 10000) AS step"))
        .agg(*churn_counts(), expr("sum(pow(score - is_churned, 2)) AS squared_error"))
        .withColumn("stayed", expr("record_count - churned_count"))
        .withColumn(
            "stayed_so_far",
            F.sum("stayed").over(Window.partitionBy("predictor").orderBy("step")),
        )
    )
    return histogram.groupBy("predictor").agg(
        F.sum("record_count").alias("held_out_records"),
        expr(
            "try_divide(sum(churned_count * (stayed_so_far - stayed / 2)), "
            "double(sum(churned_count)) * sum(stayed)) AS area_under_roc"
        ),
        expr(
            "if(predictor = 'fixed_levels', NULL, sum(squared_error) / sum(record_count)) AS mean_squared_error"
        ),
    )


def get_top_risk_reasons(
    scorecard: Scorecard, clients: DataFrame, max_reasons: int = 3
) -> DataFrame:
    """Return up to ``max_reasons`` fields per record that increase its churn probability, ranked by contribution.

    ``odds_factor`` is the churn odds ratio for the field's ``value``, relative to an average client.
    A record with no positive contributions gets a single row with a null reason.
    """
    reason_structs = ", ".join(
        f"({measure}_points AS points, '{measure}' AS field, double({measure}) AS value)"
        for measure in scorecard.points
    )
    top_reasons = f"slice(sort_array(array({reason_structs}), false), 1, {max_reasons})"
    client_cols = ("clientnum", "is_churned", "churn_probability")
    output_struct = "(place + 1 AS reason_rank, reason.field, reason.value, exp(reason.points) AS odds_factor)"
    return (
        scorecard.score(clients)
        .selectExpr(*client_cols, f"posexplode({top_reasons}) AS (place, reason)")
        .filter("reason.points > 0 OR place = 0")
        .selectExpr(
            *client_cols, f"if(reason.points > 0, {output_struct}, NULL) AS reason"
        )
        .select(*client_cols, "reason.*")
    )


def _compute_totals_and_bin_edges(
    clients: DataFrame,
) -> tuple[int, int, ValuesByMeasure]:
    """Return the record count, the churned count, and at least one bin edge for each measure."""
    probabilities = ", ".join(str(i / _NUM_BINS) for i in range(1, _NUM_BINS))
    exprs = (
        f"percentile_approx(if(abs(double({name})) < double('inf'), double({name}), NULL), array({probabilities}), 200)"
        for name in CLIENT_MEASURES
    )
    total, churned, *quantiles = clients.selectExpr(
        "count(*)", "count_if(is_churned = 1)", *exprs
    ).first()
    return (
        total,
        churned,
        {
            name: sorted(set(edges or [0.0]))
            for name, edges in zip(CLIENT_MEASURES, quantiles)
        },
    )


def _with_bins(clients: DataFrame, bin_edges: ValuesByMeasure) -> DataFrame:
    """Add a ``<measure>_range`` column holding the bin index for each measure."""
    bucketizer = Bucketizer(
        inputCols=[f"{measure}_value" for measure in bin_edges],
        outputCols=[f"{measure}_range" for measure in bin_edges],
        splitsArray=[[-math.inf, *edges, math.inf] for edges in bin_edges.values()],
        handleInvalid="keep",
    )
    value_exprs = (
        f"nvl(double({measure}), double('NaN')) AS {measure}_value"
        for measure in bin_edges
    )
    return bucketizer.transform(clients.selectExpr("*", *value_exprs))


def _count_by_bin(clients: DataFrame, bin_edges: ValuesByMeasure) -> DataFrame:
    bin_indices = ", ".join(f"int({measure}_range)" for measure in bin_edges)
    return (
        _with_bins(clients, bin_edges)
        .selectExpr(
            "is_churned", f"posexplode(array({bin_indices})) AS (measure, range_no)"
        )
        .groupBy("measure", "range_no")
        .agg(*churn_counts())
        .withColumn("measure", get(lit(list(bin_edges)), "measure"))
    )


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))
