"""Streaming jobs over the client change feed: current risk level per client, and high-risk alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from decant import schemas
from decant.changes.feeds import CHANGE_ORDER
from decant.changes.merging import append_to_journal
from decant.functions.churn import ABSENT, HIGH_RISK, risk_level_after_change
from decant.operators.lookup import Lookup
from decant.operators.ordered import latest_per_key, find_state_changes
from decant.plans.business import customer_churn_risk
from decant.session import materialize
from decant.storage import Partitioning, Table, Warehouse
from decant.streaming.runner import TriggerConfig, run_stream, read_feed_stream

CURRENT_RISK = Table("business", "current_churn_risk", key="clientnum")
LAST_LEVELS = Table("curated", "last_risk_levels", key="clientnum")
RISK_JOURNAL = Table("curated", "risk_level_journal")
HIGH_RISK_ALERTS = Table(
    "business", "high_risk_alerts", Partitioning.by_month("alert_month", "changed_at")
)

# Each stream is the only writer to its tables, so it also handles compaction. Waiting until merges make up
# this fraction of a table keeps the compaction cost proportional to the amount of merged data.
_COMPACTION_THRESHOLDS = {"least_merges": 16, "least_share": 0.25}

_ALERT_SCHEMA = (
    "change_id bigint, clientnum bigint, changed_at timestamp_ntz, previous_level string, "
    "avg_utilization_ratio double, months_inactive_12_mon bigint"
)


def stream_current_risk(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain and return a table of each client's risk level as of their latest change.

    The streaming state holds the latest change per client. Deletes are retained as tombstones so that an older
    change cannot reinsert the client. Each micro-batch emits the state rows for the clients it contains.
    """
    feed_df = read_feed_stream(
        warehouse.spark, folder, schemas.CLIENT_FEED, pace
    ).filter("clientnum IS NOT NULL")
    latest_df = latest_per_key(
        customer_churn_risk(feed_df, keep=[*CHANGE_ORDER, "is_deleted"]),
        ["clientnum"],
        CHANGE_ORDER,
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        changes_df = materialize(batch_df)
        warehouse.merge(
            CURRENT_RISK,
            changes_df,
            changes_df.filter("NOT is_deleted").drop("change_id", "is_deleted"),
        )
        warehouse.compact(CURRENT_RISK, **_COMPACTION_THRESHOLDS)

    warehouse.create(CURRENT_RISK, latest_df.drop("change_id", "is_deleted").schema)
    run_stream(
        warehouse, CURRENT_RISK.name, latest_df, write_batch, pace, output_mode="update"
    )
    return warehouse.read(CURRENT_RISK)


def stream_high_risk_alerts(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain and return a table with one alert per client transition into the high-risk level.

    In-order changes need only the client's last risk level. A late-arriving change is applied in event-time
    order and can add, update or retract a later alert, so that client's alerts from that point on are
    recomputed from the journal.
    """
    levels_df = read_feed_stream(
        warehouse.spark, folder, schemas.CLIENT_FEED, pace
    ).select(
        "clientnum",
        *CHANGE_ORDER,
        risk_level_after_change().alias("level"),
        "avg_utilization_ratio",
        "months_inactive_12_mon",
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        affected_clients, _ = append_to_journal(
            warehouse, RISK_JOURNAL, batch_df, "clientnum", "changed_at", load_id
        )
        last_levels_df = materialize(
            affected_clients.matching(warehouse.read(LAST_LEVELS))
        )
        history_df = affected_clients.matching(
            warehouse.read_loads(RISK_JOURNAL, [load_id])
        ).unionByName(last_levels_df)
        late_clients = Lookup(
            last_levels_df.filter("changed_at >= since").select("clientnum", "since"),
            ["clientnum"],
        )
        if late_clients.row_count:
            history_df = history_df.unionByName(
                late_clients.matching(warehouse.read(RISK_JOURNAL))
            )
        changes_df = materialize(_get_changes_with_lookback(history_df))
        if months := HIGH_RISK_ALERTS.partitioning.values_in(
            changes_df.filter("changed_at >= since")
        ):
            existing_df = warehouse.read_partitions(HIGH_RISK_ALERTS, months)
            unchanged_df = affected_clients.attach(existing_df).filter(
                "since IS NULL OR changed_at < since"
            )
            recomputed_df = _build_high_risk_alerts(changes_df).filter(
                "changed_at >= since"
            )
            alerts_df = unchanged_df.select(*existing_df.columns).union(
                recomputed_df.select(*existing_df.columns)
            )
            warehouse.replace_partitions(HIGH_RISK_ALERTS, months, alerts_df)
            latest_df = latest_per_key(
                changes_df.select(*levels_df.columns), ["clientnum"], CHANGE_ORDER
            )
            warehouse.merge(LAST_LEVELS, affected_clients.table, latest_df)
            warehouse.compact(LAST_LEVELS, **_COMPACTION_THRESHOLDS)

    warehouse.create(LAST_LEVELS, levels_df.schema)
    warehouse.create(HIGH_RISK_ALERTS, StructType.fromDDL(_ALERT_SCHEMA))
    run_stream(warehouse, HIGH_RISK_ALERTS.name, levels_df, write_batch, pace)
    return warehouse.read_partitions(HIGH_RISK_ALERTS)


def _get_changes_with_lookback(changes_df: DataFrame) -> DataFrame:
    """Return each client's deduplicated changes at or after ``since``, plus the latest change before it."""
    recent_id = expr("if(changed_at >= since, change_id, NULL)")
    return latest_per_key(
        changes_df.withColumn("recent_id", recent_id),
        ["clientnum", "recent_id"],
        CHANGE_ORDER,
    )


def _build_high_risk_alerts(changes_df: DataFrame) -> DataFrame:
    transitions_df = find_state_changes(
        changes_df, ["clientnum"], CHANGE_ORDER, "level"
    ).filter(col("level") == HIGH_RISK)
    return transitions_df.withColumn(
        "previous_level", coalesce("previous_state", lit(ABSENT))
    )
