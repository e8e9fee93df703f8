"""Order and client change feeds: resolving the latest changes per key and applying them to raw rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decant import schemas
from decant.operators.lookup import Lookup
from decant.operators.ordered import latest_per_key
from decant.plans.curated import SALES_INPUT_COLUMNS
from decant.storage import Table, Warehouse

FEED_COLUMNS = ("line_id", "sent_at")
CHANGE_ORDER = ("changed_at", "change_id")


class Feed(NamedTuple):
    """A change feed in which each change replaces all rows with the same ``key``.

    The ``journal`` table stores the listed ``columns`` of each change. ``current`` resolves any subset of
    journal rows to the current rows for their keys.
    """

    journal: Table
    columns: tuple[str, ...]
    key: str
    time: str
    current: Callable[[DataFrame], DataFrame]

    def unchanged(self, warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows whose key does not appear in the journal."""
        if not warehouse.exists(self.journal):
            return raw_df
        changed_keys = Lookup(
            warehouse.read(self.journal).select(self.key).distinct(), [self.key]
        )
        return changed_keys.others(raw_df).select(*raw_df.columns)

    def applied_to(self, warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows with all changes in the journal applied."""
        if not warehouse.exists(self.journal):
            return raw_df
        changes_df = self.current(warehouse.read(self.journal))
        return self.unchanged(warehouse, raw_df).unionByName(
            changes_df, allowMissingColumns=True
        )


def get_latest_versions(lines: DataFrame) -> Lookup:
    """Return a lookup of ``latest_sent_at`` by ``order_id``."""
    lines_by_order = lines.filter("order_id IS NOT NULL").groupBy("order_id")
    return Lookup(
        lines_by_order.agg(F.max("sent_at").alias("latest_sent_at")), ["order_id"]
    )


def get_lines_for_versions(latest_versions: Lookup, lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each order's latest version."""
    return (
        latest_versions.matching(lines)
        .filter("sent_at = latest_sent_at")
        .select(*lines.columns)
        .distinct()
    )


def _get_current_lines(lines: DataFrame) -> DataFrame:
    """Return each order's lines with the latest ``sent_at``, which supersede all its other lines."""
    return get_lines_for_versions(get_latest_versions(lines), lines)


def _get_current_records(changes: DataFrame) -> DataFrame:
    """Return each client's latest change unless it is a delete. Each change contains the full record."""
    return (
        latest_per_key(changes, ["clientnum"], CHANGE_ORDER)
        .filter("NOT is_deleted")
        .drop("is_deleted", "change_id")
    )


ORDER_CHANGES = Feed(
    Table("raw", "coffee_sales_journal"),
    (*SALES_INPUT_COLUMNS, *FEED_COLUMNS),
    "order_id",
    "sent_at",
    _get_current_lines,
)
CLIENT_CHANGES = Feed(
    Table("raw", "bank_churners_journal"),
    tuple(schemas.CLIENT_FEED.names),
    "clientnum",
    "changed_at",
    _get_current_records,
)
