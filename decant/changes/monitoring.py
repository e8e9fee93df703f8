"""Change feed monitoring: late-arriving data, field-level changes and client data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, ln

from decant.changes.clients import get_state_changes
from decant.changes.feeds import CHANGE_ORDER
from decant.functions.dates import month_start
from decant.functions.numbers import finite_or_null
from decant.operators.columns import filter_not_null
from decant.operators.ordered import latest_per_key, with_running_totals
from decant.plans.curated import SALES_KEYS
from decant.schemas import CLIENT_MEASURES

# Conventional thresholds for the population stability index (PSI).
_DRIFT_STATUS_SQL = """
    CASE WHEN stability_index < 0.1D THEN 'stable' WHEN stability_index < 0.25D THEN 'watch' ELSE 'shifted' END"""


def compute_feed_lateness(
    sales_feed_df: DataFrame, threshold_days: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Compute the share of lines sent within each of ``threshold_days`` of their order date, by ``sent_at`` week.

    This shows how long a day's reported figures keep changing. Duplicate lines are counted once.
    """
    lines_df = filter_not_null(sales_feed_df, SALES_KEYS).selectExpr(
        "line_id",
        "trunc(date(sent_at), 'week') AS week",
        "datediff(date(sent_at), order_date) AS days_late",
    )
    share_exprs = (
        expr(f"avg(int(days_late <= {days})) AS within_{days}_days")
        for days in threshold_days
    )
    return (
        lines_df.distinct()
        .groupBy("week")
        .agg(count("*").alias("line_count"), *share_exprs)
    )


def count_field_changes(client_feed_df: DataFrame) -> DataFrame:
    """Count, per month, how often each curated field differs from the client's previous version."""
    updates_df = get_state_changes(client_feed_df).filter(
        "NOT state.is_deleted AND NOT previous_state.is_deleted"
    )
    changed_fields_sql = ", ".join(
        f"if(state.record.{name} <=> previous_state.record.{name}, NULL, '{name}')"
        for name in updates_df.select("state.record.*").columns
    )
    return (
        updates_df.withColumn("field", expr(f"explode(array({changed_fields_sql}))"))
        .filter("field IS NOT NULL")
        .groupBy(month_start(col("changed_at")).alias("month"), "field")
        .agg(
            count("*").alias("change_count"),
            count_distinct("clientnum").alias("client_count"),
        )
    )


def measure_drift(raw_df: DataFrame, client_feed_df: DataFrame) -> DataFrame:
    """Compute the drift of each numeric measure between the raw records and the feed's latest records.

    The population stability index is binned by the exact deciles of the raw records. A ``shifted`` verdict
    means that thresholds and models fitted to those records should be reviewed.
    """
    changes_df = client_feed_df.filter("clientnum IS NOT NULL").select(
        "clientnum", *CHANGE_ORDER, "is_deleted", *CLIENT_MEASURES
    )
    latest_df = latest_per_key(changes_df, ["clientnum"], CHANGE_ORDER).filter(
        "NOT is_deleted"
    )
    populations = ("loaded", "changed")
    sum_exprs = [F.sum(population).alias(population) for population in populations]
    counts_df = (
        raw_df.selectExpr(*CLIENT_MEASURES, "1 AS loaded", "0 AS changed")
        .union(latest_df.selectExpr(*CLIENT_MEASURES, "0 AS loaded", "1 AS changed"))
        .unpivot(populations, CLIENT_MEASURES, "measure", "value")
        .filter(finite_or_null(col("value")).isNotNull())
        .groupBy("measure", "value")
        .agg(*sum_exprs)
    )
    # Smooth each decile's count by 0.5 so that an empty bin does not make the PSI infinite.
    expected, actual = (
        expr(f"({population} + 0.5D) / {population}_total")
        for population in populations
    )
    return (
        with_running_totals(counts_df, ["measure"], "value", populations)
        .filter("loaded_total > 0 AND changed_total > 0")
        .groupBy(
            "measure",
            "loaded_total",
            "changed_total",
            expr("least(10 * loaded_before DIV loaded_total, 9)"),
        )
        .agg(*sum_exprs)
        .groupBy("measure")
        .agg(
            *(
                F.sum(population).alias(f"{population}_count")
                for population in populations
            ),
            F.sum((actual - expected) * ln(actual / expected)).alias("stability_index"),
        )
        .withColumn("verdict", expr(_DRIFT_STATUS_SQL))
    )
