"""A daily sales report table that is updated incrementally from the sales feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull

from decant import schemas
from decant.changes.feeds import FEED_COLUMNS
from decant.changes.merging import build_period_filter, replace_periods
from decant.changes.orders import as_feed_lines
from decant.operators.columns import filter_not_null
from decant.operators.lookup import Lookup
from decant.plans.business import daily_sales_report
from decant.plans.curated import SALES_INPUT_COLUMNS, SALES_KEYS, curate_sales
from decant.session import run_concurrently, temporary_checkpoints
from decant.storage import Table, Warehouse


class IncrementalReport:
    """Maintains the ``business.<name>`` table from the feed and the initial contents of an optional ``raw`` table.

    Lines are stored once, sorted by date. An index sorted by order id records the dates on which each order
    has lines. Each batch looks up its orders in the index and records their current versions. Only the
    affected dates are then re-aggregated from their lines, and the scan skips all other dates. This avoids
    the rounding errors that would accumulate from adding and subtracting deltas.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, raw: Table | None = None
    ) -> None:
        self.table = Table("business", name)
        self.raw_lines = Table("curated", f"{name}_raw_lines")
        self._warehouse = warehouse
        self._raw = raw
        self._journal = Table("raw", f"{name}_journal")
        self._index = Table("curated", f"{name}_order_index")
        self._order_days = Table("curated", f"{name}_order_days")

    def start(self) -> None:
        """Write the raw lines, their index and the initial report, unless the report already exists."""
        warehouse = self._warehouse
        if warehouse.exists(self.table):
            return
        if not self._raw:
            warehouse.reset(
                self.table,
                _build_report(
                    warehouse.spark.createDataFrame([], schemas.SALES)
                ).schema,
            )
            return
        lines_df = as_feed_lines(filter_not_null(warehouse.read(self._raw), SALES_KEYS))
        stored_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(self.raw_lines, lines_df.orderBy("order_date")),
            lambda: warehouse.replace(self._index, _build_index_entries(lines_df)),
        )
        warehouse.replace(self.table, _build_report(stored_df))

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._warehouse.read(self.table)

    def apply(self, batch_df: DataFrame, load_id: str | None = None) -> None:
        """Update the report with a batch from the feed. Report rows with no remaining lines are deleted."""
        warehouse = self._warehouse
        with temporary_checkpoints(warehouse.spark):
            lines_df = batch_df.filter("order_id IS NOT NULL").select(
                *SALES_INPUT_COLUMNS, *FEED_COLUMNS
            )
            appended_df = warehouse.append(
                self._journal, lines_df.sortWithinPartitions("order_date"), load_id
            )
            entries_df = warehouse.append(
                self._index, _build_index_entries(appended_df), load_id
            )
            versions_df = Lookup(
                entries_df.select("order_id").distinct(), ["order_id"]
            ).matching(warehouse.read(self._index))
            order_days_df = _order_days(versions_df).sortWithinPartitions("order_date")
            date_filter = build_period_filter(
                warehouse.append(self._order_days, order_days_df, load_id), "order_date"
            )

            outdated_df = warehouse.read(self._order_days).filter(
                date_filter & col("has_outdated_lines")
            )
            latest_df = outdated_df.groupBy("order_id").agg(
                F.max("latest_sent_at").alias("latest_sent_at")
            )
            affected_lines_df = (
                warehouse.read(self._journal).filter(date_filter).distinct()
            )
            if self._raw:
                affected_lines_df = affected_lines_df.unionByName(
                    warehouse.read(self.raw_lines).filter(date_filter)
                )
            current_df = Lookup(latest_df, ["order_id"]).attach(affected_lines_df)
            current_df = current_df.filter(
                "latest_sent_at IS NULL OR sent_at >= latest_sent_at"
            )
            replace_periods(
                warehouse, self.table, date_filter, _build_report(current_df)
            )

    def catch_up(self, feed_df: DataFrame, num_batches: int = 3) -> None:
        """Apply a backlog in batches of equal ``sent_at`` intervals to limit the work lost on failure."""
        sent_seconds = expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
        )
        min_seconds, max_seconds = feed_df.agg(
            F.min(sent_seconds), F.max(sent_seconds)
        ).first()
        if min_seconds is None:
            return
        interval = (max_seconds - min_seconds) // num_batches + 1
        for start in range(min_seconds, min_seconds + num_batches * interval, interval):
            self.apply(
                feed_df.filter(
                    (sent_seconds >= start) & (sent_seconds < start + interval)
                )
            )


def _build_report(lines_df: DataFrame) -> DataFrame:
    return daily_sales_report(curate_sales(lines_df))


def _build_index_entries(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.select("order_id", "order_date", "sent_at")
        .distinct()
        .orderBy("order_id", "order_date", "sent_at")
    )


def _order_days(versions_df: DataFrame) -> DataFrame:
    """Return, per order and order date, the order's latest version and whether that date has superseded lines."""
    latest_sent_at = F.max("last_sent_at").over(Window.partitionBy("order_id"))
    return (
        versions_df.groupBy("order_id", "order_date")
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            bool_or(isnull("sent_at")).alias("has_raw_lines"),
        )
        .withColumn("latest_sent_at", latest_sent_at)
        .selectExpr(
            "order_id",
            "order_date",
            "latest_sent_at",
            "has_raw_lines OR first_sent_at < latest_sent_at AS has_outdated_lines",
        )
    )
