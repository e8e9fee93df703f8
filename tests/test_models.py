"""Test models against brute-force references where an exact result exists, otherwise on holdout accuracy."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from decant import schemas
from decant.functions.churn import risk_level
from decant.models import churn_weights, prices, queries, scorecard, segments
from decant.models.risk_rules import learn_risk_rules
from decant.plans.curated import curate_clients
from decant.reports.churn import estimate_survival
from decant.sources.datasets import RAW_CLIENTS, RAW_SALES
from decant.sqlfiles import expand_includes
from tests.builders import parse_date, create_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def clients(spark, medium_data):
    return curate_clients(RAW_CLIENTS.read(spark, medium_data))


def load_clients(data_dir: str) -> pd.DataFrame:
    clients_pdf = pd.read_parquet(f"{data_dir}/bank_churners_raw.parquet")
    return clients_pdf.assign(
        is_churned=(clients_pdf.attrition_flag != "Existing Customer").astype(int)
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_odds_ratios_match_newtons_method(spark, data):
    pdf = load_clients(data)
    pdf = pdf[np.isfinite(pdf[list(churn_weights.FEATURES)]).all(axis=1)]
    features = pdf[list(churn_weights.FEATURES)].to_numpy()
    design = np.column_stack(
        [np.ones(len(pdf)), (features - features.mean(0)) / features.std(0)]
    )
    penalty, weights = np.diag([0] + [0.01] * 6), np.zeros(7)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - pdf.is_churned) / len(pdf) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(pdf) + penalty, gradient
        )
    terms = ("intercept", *churn_weights.FEATURES)
    expected = [
        (term, float(np.exp(weight)), len(pdf)) for term, weight in zip(terms, weights)
    ]
    assert_same_rows(
        queries.churn_logistic_weights(spark, data), expected, tolerance=1e-6
    )


def test_constant_features_have_zero_weight_and_single_class_yields_no_model(spark):
    statuses = ["Existing Customer"] * 3 + [None]
    records = [
        dict.fromkeys(churn_weights.FEATURES, 3) | {"attrition_flag": status}
        for status in statuses
    ]
    constant_df = curate_clients(create_df(spark, schemas.CLIENTS, records))
    expected = [
        ("intercept", 1 / 3, 4),
        *((name, 1.0, 4) for name in churn_weights.FEATURES),
    ]
    assert_same_rows(churn_weights.compute_churn_odds_ratios(constant_df), expected)
    assert churn_weights.compute_churn_odds_ratios(
        constant_df.where("is_churned = 0")
    ).isEmpty()


def build_reference_tree(
    node_pdf: pd.DataFrame, total_count: int, path: str = ""
) -> list[tuple]:
    def compute_impurity(labels: np.ndarray) -> Fraction:
        return Fraction(int(labels.sum()) * int((1 - labels).sum()), len(labels))

    labels = node_pdf.is_churned.to_numpy()
    best_split = (compute_impurity(labels), None, None)
    for measure in schemas.CLIENT_MEASURES if len(path) < 2 else ():
        values = node_pdf[measure].to_numpy(float)
        for threshold in np.unique(values[np.isfinite(values)]):
            is_left = values < threshold
            if min(is_left.sum(), (~is_left).sum()) * 50 >= total_count:
                split = (
                    compute_impurity(labels[is_left])
                    + compute_impurity(labels[~is_left]),
                    measure,
                    float(threshold),
                )
                best_split = min(best_split, split, key=lambda candidate: candidate[0])
    _, measure, threshold = best_split
    nodes = [(path or "root", measure, threshold, len(node_pdf), int(labels.sum()))]
    if measure:
        is_left = node_pdf[measure] < threshold
        nodes += build_reference_tree(node_pdf[is_left], total_count, f"{path}L")
        nodes += build_reference_tree(node_pdf[~is_left], total_count, f"{path}R")
    return nodes


@pytest.mark.usefixtures("as_on_a_cluster")
def test_learned_rules_match_exhaustive_search(spark, data):
    clients_pdf = load_clients(data)
    assert_same_rows(
        queries.learned_risk_rules(spark, data),
        build_reference_tree(clients_pdf, len(clients_pdf)),
    )


def test_split_ties_break_by_column_order_then_lowest_threshold(spark):
    statuses = [None, "Existing Customer", None]
    records = [
        {"attrition_flag": s, "months_on_book": n, "total_trans_ct": n}
        for n, s in enumerate(statuses)
    ]
    splits_df = learn_risk_rules(
        curate_clients(create_df(spark, schemas.CLIENTS, records))
    ).where("split_measure IS NOT NULL")
    assert_same_rows(
        splits_df,
        [("root", "months_on_book", 1.0, 3, 2), ("R", "months_on_book", 2.0, 2, 1)],
    )


def test_scorecard_outperforms_baselines_and_reports_correct_metrics(
    warehouse, clients
):
    scored_pdf = (
        scorecard.train_and_score(warehouse, clients)
        .withColumn("level", risk_level())
        .toPandas()
    )
    test_pdf = scored_pdf[scored_pdf.held_out]
    base_rate = scored_pdf.is_churned[~scored_pdf.held_out].mean()
    model_auc = compute_roc_auc(test_pdf.churn_probability, test_pdf.is_churned)
    rules_auc = compute_roc_auc(
        test_pdf.level.map({"High Risk": 3, "Medium Risk": 2, "Low Risk": 1}),
        test_pdf.is_churned,
    )
    model_brier, base_brier = (
        ((pred - test_pdf.is_churned) ** 2).mean()
        for pred in (test_pdf.churn_probability, base_rate)
    )
    assert model_auc >= rules_auc + 0.1
    assert model_brier < base_brier
    expected = [
        ("scorecard", model_auc, model_brier),
        ("fixed_levels", rules_auc, None),
        ("base_rate", 0.5, base_brier),
    ]
    assert_same_rows(
        warehouse.read(scorecard.SCORECARD_QUALITY).drop("held_out_records"),
        expected,
        tolerance=1e-3,
    )


def test_scorecard_scores_all_records_without_holdout_leakage(
    spark, warehouse, awkward_data
):
    clients_df = curate_clients(RAW_CLIENTS.read(spark, awkward_data))
    flipped_df = clients_df.withColumn(
        "is_churned", expr("if(clientnum % 5 = 0, 1 - is_churned, is_churned)")
    )
    original_scores, flipped_scores = (
        collect_rows(
            scorecard.train_and_score(warehouse, df).select("churn_probability")
        )
        for df in (clients_df, flipped_df)
    )
    assert len(original_scores) == clients_df.count()
    assert all(0 <= probability <= 1 for (probability,) in original_scores)
    assert_same_rows(flipped_scores, original_scores)


def test_risk_reasons_are_highest_scoring_features(spark):
    model = scorecard.Scorecard(
        base=0.0,
        cuts={"customer_age": [60.0], "total_trans_ct": [30.0]},
        points={"customer_age": [-1.0, 0.5, 0.0], "total_trans_ct": [2.0, -1.0, 0.25]},
    )
    records = [
        {"clientnum": client_id, "customer_age": age, "total_trans_ct": count}
        for client_id, (age, count) in enumerate([(70, 5), (20, None), (20, 99)])
    ]
    reasons_df = scorecard.get_top_risk_reasons(
        model, curate_clients(create_df(spark, schemas.CLIENTS, records))
    )
    expected = [
        (0, 1, "total_trans_ct", 5.0, np.exp(2.0)),
        (0, 2, "customer_age", 70.0, np.exp(0.5)),
        (1, 1, "total_trans_ct", None, np.exp(0.25)),
        (2, None, None, None, None),
    ]
    assert_same_rows(reasons_df.drop("is_churned", "churn_probability"), expected)


def test_segments_converge_with_low_inertia(spark, medium_data):
    segments_pdf = queries.bank_customer_segments(spark, medium_data).toPandas()
    points = segments_pdf[list(segments.FEATURES)] / segments_pdf[
        list(segments.FEATURES)
    ].std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(segments_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.98
    quintiles = (
        pd.qcut(points[name].rank(method="first"), 5, labels=False) for name in points
    )
    assert compute_inertia(segments_pdf.segment) <= 0.75 * min(
        map(compute_inertia, quintiles)
    )


def test_five_distinct_points_get_five_segments_despite_skew(spark, warehouse):
    limits = [0.0] * 500 + [1.0, 2.0, 50.0, 1e4, None]
    records = [
        dict.fromkeys(segments.FEATURES, 1) | {"credit_limit": limit}
        for limit in limits
    ]
    clients_df = create_df(spark, schemas.CLIENTS, records)
    segments.fit_segments(warehouse, clients_df)
    assignments_df = (
        segments.assign_segments(warehouse, clients_df)
        .select("credit_limit", "segment")
        .distinct()
    )
    assert_same_rows(assignments_df, zip([0.0, 1.0, 2.0, 50.0, 1e4], range(5)))


def test_price_model_halves_fallback_error_and_reports_correct_metrics(
    spark, warehouse, medium_data
):
    estimates_pdf = prices.train_and_estimate(
        warehouse, RAW_SALES.read(spark, medium_data)
    ).toPandas()
    test_pdf = estimates_pdf[estimates_pdf.held_out & (estimates_pdf.given_price > 0)]
    fallback = (
        test_pdf.product_id.str[:1].map({"E": 3, "L": 6, "A": 4.5, "M": 6.5}).fillna(5)
    )
    error, fallback_error = (
        (pred - test_pdf.given_price).abs().median()
        for pred in (test_pdf.estimated_price, fallback)
    )
    assert error <= fallback_error / 2
    assert_same_rows(
        warehouse.read(prices.PRICE_MODEL_QUALITY),
        [(len(test_pdf), error, fallback_error)],
        tolerance=0.02,
    )


def test_price_model_estimates_all_lines_without_holdout_leakage(
    spark, warehouse, awkward_data
):
    raw_df = RAW_SALES.read(spark, awkward_data)
    estimates_df = prices.train_and_estimate(warehouse, raw_df)
    statement = """
        SELECT
            order_id, order_date, product_id,
            if(imputed, NULL, price) AS given_price, day(order_date) % 5 = 0 AS held_out
        FROM ({{ priced_lines }})
    """
    assert_matches_sql(
        estimates_df.drop("estimated_price"), expand_includes(statement), awkward_data
    )
    estimates = collect_rows(estimates_df.drop("given_price"))
    assert all(0 < row[-1] < np.inf for row in estimates)
    altered_df = raw_df.withColumn(
        "unit_price", expr("if(day(order_date) % 5 = 0, 99, unit_price)")
    )
    assert_same_rows(
        prices.train_and_estimate(warehouse, altered_df).drop("given_price"), estimates
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    forecast_pdf = (
        queries.daily_sales_forecast(spark, medium_data)
        .toPandas()
        .sort_values("order_date")
    )
    assert len(forecast_pdf) == 6 * (366 + 7)
    forecast_pdf["last_week"] = forecast_pdf.groupby("coffee_type").actual_sales.shift(
        7
    )
    eval_pdf = forecast_pdf[
        forecast_pdf.order_date <= parse_date("2024-12-31")
    ].dropna()
    error, naive_error = (
        (pred - eval_pdf.actual_sales).abs().sum()
        for pred in (eval_pdf.forecast_sales, eval_pdf.last_week)
    )
    assert error <= 0.9 * naive_error


def test_survival_counts_all_tenures_and_reports_invalid_ones(spark):
    schema = "months_on_book long, is_churned int, avg_utilization_ratio double, months_inactive_12_mon long"
    clients_df = create_df(spark, schema, [(10, 1), (1201, 0), (None, 1), (-1, 0)])
    expected = [(10, 2, 1, 0.5), (1201, 1, 0, 0.5), (None, 2, 1, None)]
    assert_same_rows(estimate_survival(clients_df).drop("churn_risk_level"), expected)
