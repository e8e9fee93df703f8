"""Churn risk transitions and month-end snapshots, computed from the raw client records and the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    lit,
    unix_date,
)

from decant.changes.feeds import CHANGE_ORDER
from decant.functions.churn import (
    ABSENT,
    RISK_LEVELS,
    is_churned,
    risk_level,
    risk_level_after_change,
)
from decant.functions.dates import month_start
from decant.operators.ordered import latest_per_key


def count_risk_transitions(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count clients by their risk level in the raw table and their level after applying the feed.

    A client with multiple raw records starts at the highest risk level among them.
    """
    levels = lit(list(RISK_LEVELS))
    highest_level = element_at(
        levels, F.min(array_position(levels, risk_level())).cast("int")
    )
    baseline_df = (
        raw_df.filter("clientnum IS NOT NULL")
        .groupBy("clientnum")
        .agg(highest_level.alias("before"))
    )
    changes_df = feed_df.filter("clientnum IS NOT NULL").select(
        "clientnum", *CHANGE_ORDER, risk_level_after_change().alias("after")
    )
    return (
        baseline_df.join(
            latest_per_key(changes_df, ["clientnum"], CHANGE_ORDER), "clientnum", "full"
        )
        .groupBy(
            coalesce("before", lit(ABSENT)).alias("from_level"),
            coalesce("after", "before").alias("to_level"),
        )
        .agg(count("*").alias("client_count"))
        .withColumn(
            "share",
            col("client_count")
            / F.sum("client_count").over(Window.partitionBy("from_level")),
        )
    )


def compute_month_end_risk(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count total and churned records per risk level at the end of each month that has changes in the feed.

    To avoid duplicating records for every month, each record is assigned a validity interval, and only the
    counts per interval are exploded into months.
    """
    month = month_start(col("changed_at"))
    changes_df = feed_df.filter("clientnum IS NOT NULL").select(
        "clientnum",
        month.alias("since"),
        *CHANGE_ORDER,
        risk_level_after_change().alias("churn_risk_level"),
        lit(1).alias("record_count"),
        is_churned().alias("churned_count"),
    )
    month_end_changes_df = latest_per_key(
        changes_df, ["clientnum", "since"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    baseline_df = raw_df.groupBy(
        "clientnum", risk_level().alias("churn_risk_level")
    ).agg(count("*").alias("record_count"), F.sum(is_churned()).alias("churned_count"))
    # Each client now has at most one row per month plus up to three baseline rows, whose null month sorts first.
    start_day = coalesce(unix_date("since").cast("bigint"), lit(-(2**32)))
    following_window = (
        Window.partitionBy("clientnum")
        .orderBy(start_day)
        .rangeBetween(1, Window.unboundedFollowing)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("record_count", "churned_count")]
    intervals_df = (
        month_end_changes_df.unionByName(baseline_df, allowMissingColumns=True)
        .withColumn("until", F.min("since").over(following_window))
        .filter(col("churn_risk_level") != ABSENT)
        .groupBy("since", "until", "churn_risk_level")
        .agg(*sum_exprs)
    )
    return (
        intervals_df.withColumn("months", feed_df.agg(collect_set(month)).scalar())
        .withColumn("month", explode("months"))
        .filter(
            "(since IS NULL OR since <= month) AND (until IS NULL OR month < until)"
        )
        .groupBy("month", "churn_risk_level")
        .agg(*sum_exprs)
    )
