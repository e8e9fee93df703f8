"""Shared helpers for incremental merges: journalling changes and writing only the affected data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from decant.changes.feeds import Feed
from decant.operators.lookup import Lookup
from decant.plans.branches import Pipeline
from decant.session import temporary_checkpoints
from decant.storage import Table, Warehouse


class Increment(NamedTuple):
    """A batch of changes that has been appended to the journal."""

    named: Lookup
    """The keys in the batch, each with ``since``, the timestamp of its earliest change."""

    is_recent: Column
    """Filter for journal rows at or after the batch's earliest change; lets the scan skip older files."""


def append_to_journal(
    warehouse: Warehouse,
    journal: Table,
    changes_df: DataFrame,
    key: str,
    time_col: str,
    load_id: str | None,
) -> Increment:
    """Append the changes with a non-null ``key`` to a journal."""
    appended_df = warehouse.append(journal, changes_df.filter(isnotnull(key)), load_id)
    changed_keys = Lookup(
        appended_df.groupBy(key).agg(F.min(time_col).alias("since")),
        [key],
        since=F.min("since").cast("string"),
    )
    return Increment(
        changed_keys,
        col(time_col) >= lit(changed_keys.measured["since"]).cast("timestamp_ntz"),
    )


def merge_feed(
    warehouse: Warehouse,
    pipeline: Pipeline,
    batch_df: DataFrame,
    load_id: str | None = None,
) -> DataFrame:
    """Merge a batch of changes into a pipeline's curated table, which also updates its view.

    Only the current rows of the changed keys are written, so the cost scales with the batch size. The journal
    also retains deletes and cancelled orders, so an older, late-arriving change cannot undo them.
    Returns the curated rows with the columns that identify each row's change; these are null for raw rows.
    """
    with temporary_checkpoints(warehouse.spark):
        keys_df, current_df = journal_increment(
            warehouse, pipeline.feed, batch_df, load_id
        )
        warehouse.merge(pipeline.curated, keys_df, pipeline.curate(current_df))
    return warehouse.read_traced(pipeline.curated).drop("file_id", "record_key")


def journal_increment(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, load_id: str | None
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the feed's journal, and return the changed keys and their current rows."""
    projected_df = batch_df.select(*feed.columns)
    changed_keys, is_recent = append_to_journal(
        warehouse, feed.journal, projected_df, feed.key, feed.time, load_id
    )
    changes_df = changed_keys.matching(
        warehouse.read(feed.journal).filter(is_recent)
    ).drop("since")
    return changed_keys.table, feed.current(changes_df)


def build_period_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on ``column`` that matches the days or hours present in ``df``.

    The number of collected periods is bounded by the date range, and using literals enables predicate
    pushdown to the Parquet scan.
    """
    data_type = df.schema[column].dataType.simpleString()
    periods = (
        df.filter(isnotnull(column))
        .select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    )
    literals = ", ".join(f"{data_type} '{period}'" for (period,) in periods)
    return expr(f"{column} IN ({literals})" if periods else "false")


def replace_periods(
    warehouse: Warehouse, table: Table, period_filter: Column, df: DataFrame
) -> None:
    """Replace the rows of a summary table that match ``period_filter`` with ``df``.

    This rewrites the whole table, which stays small because it is aggregated by period.
    """
    if warehouse.exists(table):
        df = warehouse.read(table).filter(~period_filter).unionByName(df)
    warehouse.replace(table, df.hint("rebalance"))
