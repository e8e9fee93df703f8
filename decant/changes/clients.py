"""Client history (SCD Type 2) built from inserts, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from decant.changes.feeds import CHANGE_ORDER
from decant.operators.lookup import has_hot_key
from decant.operators.ordered import latest_per_key, find_state_changes
from decant.plans.curated import curate_clients
from decant.storage import Table

CLIENT_HISTORY = Table("curated", "bank_customer_history")


def build_client_history(feed_df: DataFrame) -> DataFrame:
    """Return every version of each client's curated record, valid from ``valid_from`` to ``valid_to`` (exclusive).

    No-op changes do not create a version, and a delete only closes the current one. When a client's changes
    share a timestamp, the one with the highest ``change_id`` is used.
    """
    versions_df = get_state_changes(feed_df).filter("NOT state.is_deleted")
    return versions_df.selectExpr(
        "clientnum", "state.record.*", "changed_at AS valid_from", "run_end AS valid_to"
    )


def get_state_changes(feed_df: DataFrame) -> DataFrame:
    """Return the changes that alter a client's ``state``: its ``is_deleted`` flag or, if not deleted, its ``record``.

    The record is curated. Each row includes ``previous_state`` and ``run_end``, the time of the next state change.
    """
    changes_df = curate_clients(feed_df.filter("clientnum IS NOT NULL"))
    record_columns = [
        name
        for name in changes_df.columns
        if name not in ("clientnum", "is_deleted", *CHANGE_ORDER)
    ]
    state = struct(
        "is_deleted", when(~col("is_deleted"), struct(*record_columns)).alias("record")
    )
    states_df = latest_per_key(
        changes_df.select("clientnum", *CHANGE_ORDER, state.alias("state")),
        ["clientnum", "changed_at"],
        ["change_id"],
    )
    return find_state_changes(
        states_df,
        ["clientnum"],
        ["changed_at"],
        "state",
        has_hot_key(changes_df, ["clientnum"]),
    )
