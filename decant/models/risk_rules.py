"""A shallow decision tree for churn, whose paths are comparable to the hand-written risk rules.

Unlike Spark ML's trees, which bin feature values, this evaluates every distinct value of every measure
as a threshold. Each level of the tree takes one pass over the data.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    when,
)

from decant.functions.numbers import finite_or_null, sum_or_zero
from decant.operators.ordered import with_running_totals, top_n_per_key
from decant.reports.churn import churn_counts, unpivot_measures
from decant.schemas import CLIENT_MEASURES
from decant.session import create_small_dataframe

_SCHEMA = "path string, split_measure string, threshold double, record_count bigint, churned_count bigint"


class _TreeNode(NamedTuple):
    path: str
    split_measure: str | None
    threshold: float | None
    record_count: int
    churned_count: int


def learn_risk_rules(
    clients: DataFrame, max_depth: int = 2, min_leaf_percent: int = 2
) -> DataFrame:
    """Fit the tree and return its nodes. Records below a node's threshold go to ``L``, all others to ``R``.

    Each node uses the split with the lowest Gini impurity that leaves at least ``min_leaf_percent`` of all
    records in each child, provided it reduces impurity. Ties are broken by column order, then lowest threshold.
    """
    record_count, churned_count = clients.agg(
        count("*"), sum_or_zero("is_churned")
    ).first()
    nodes = {"": _TreeNode("root", None, None, record_count, churned_count)}
    min_leaf_size = -(-record_count * min_leaf_percent // 100)
    path = lit("")
    for _ in range(max_depth):
        splits = _find_best_splits(
            clients.withColumn("path", path).filter("path IS NOT NULL"), min_leaf_size
        )
        if not splits:
            break
        for split in splits:
            parent = nodes[split.path] = nodes[split.path]._replace(
                split_measure=split.measure, threshold=split.value
            )
            left_counts = (split.record_count_before, split.churned_count_before)
            right_counts = (
                parent.record_count - left_counts[0],
                parent.churned_count - left_counts[1],
            )
            for child_path, counts in (
                (f"{split.path}L", left_counts),
                (f"{split.path}R", right_counts),
            ):
                nodes[child_path] = _TreeNode(child_path, None, None, *counts)
        path = coalesce(
            *(when(path == split.path, _child_path(split)) for split in splits)
        )
    return create_small_dataframe(clients.sparkSession, list(nodes.values()), _SCHEMA)


def _child_path(split: Row) -> Column:
    return when(col(split.measure) < split.value, f"{split.path}L").otherwise(
        f"{split.path}R"
    )


def _find_best_splits(clients: DataFrame, min_leaf_size: int) -> list[Row]:
    """Return the best split for each node, omitting nodes where no split reduces impurity."""
    # Map nulls to NaN, which sorts after all numbers, so that both fall to the right of every threshold.
    value = expr("nvl(value, double('NaN'))").alias("value")
    counts = (
        unpivot_measures(clients, "path")
        .groupBy("path", "measure", value)
        .agg(*churn_counts())
    )
    totals = with_running_totals(
        counts, ["path", "measure"], "value", ["record_count", "churned_count"]
    )

    left, churned_left = (
        col(f"{name}_before").cast("double")
        for name in ("record_count", "churned_count")
    )
    right = col("record_count_total") - left
    churned_right = col("churned_count_total") - churned_left
    # Divide only once so that equally good splits get identical floats and the tie-breakers apply.
    impurity = (
        churned_left * (left - churned_left) * right
        + churned_right * (right - churned_right) * left
    ) / (left * right)
    candidates = totals.filter(
        finite_or_null(col("value")).isNotNull() & (least(left, right) >= min_leaf_size)
    )
    order_by = [
        impurity,
        array_position(lit(list(CLIENT_MEASURES)), col("measure")),
        col("value"),
    ]
    return list(
        filter(
            _reduces_impurity,
            top_n_per_key(candidates, ["path"], order_by, 1).collect(),
        )
    )


def _reduces_impurity(split: Row) -> bool:
    """Check whether the split reduces impurity, i.e. the left child's churn rate differs from its parent's."""
    left_rate = Fraction(split.churned_count_before, split.record_count_before)
    return left_rate != Fraction(split.churned_count_total, split.record_count_total)
