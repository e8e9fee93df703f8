"""Streaming jobs over the sales feed: a curated log, the live daily report and an hourly audit.

A redelivered line has the same ``line_id`` and ``sent_at`` as the original. Deduplication checks the stored
tables, and only within the batch's ``sent_at`` range, which avoids unbounded streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from decant import schemas
from decant.changes.feeds import FEED_COLUMNS
from decant.changes.merging import build_period_filter, replace_periods
from decant.changes.report import IncrementalReport
from decant.operators.columns import move_columns_to_front
from decant.operators.lookup import Lookup
from decant.plans.curated import (
    curate_sales,
    drop_reason,
    dropped_sales,
    is_price_imputed,
)
from decant.session import map_concurrently, materialize_with_metrics
from decant.storage import Table, Warehouse
from decant.streaming.runner import TriggerConfig, run_stream, read_feed_stream

SALES_LOG = Table("curated", "coffee_sales_log")
SALES_LOG_QUARANTINE = Table("curated", "coffee_sales_log_quarantine")
LIVE_REPORT = Table("business", "live_daily_sales")
FEED_ARRIVALS = Table("raw", "sales_feed_arrivals")
FEED_AUDIT = Table("business", "sales_feed_audit")


def stream_curated_sales(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Curate the feed into a deduplicated log of sales lines, and return the log.

    Corrections are appended without replacing the original lines. Lines with missing keys are quarantined.
    """
    feed_df = read_feed_stream(warehouse.spark, folder, schemas.SALES_FEED, pace)
    transforms = {SALES_LOG: _build_sales_log, SALES_LOG_QUARANTINE: dropped_sales}

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        lines, sent_range = materialize_with_metrics(
            batch_df.distinct(),
            first=F.min("sent_at").cast("string"),
            last=F.max("sent_at").cast("string"),
        )
        logged_df, quarantined_df = (
            warehouse.read(table).select(*FEED_COLUMNS) for table in transforms
        )
        in_sent_range = col("sent_at").between(
            *(
                lit(sent_range[bound]).cast(schemas.TIMESTAMP_NTZ)
                for bound in ("first", "last")
            )
        )
        # Filter by the batch's line IDs first so that existing lines are scanned but not shuffled.
        existing_ids_df = (
            logged_df.union(quarantined_df).filter(in_sent_range).select("line_id")
        )
        duplicate_ids = Lookup(
            Lookup(lines.select("line_id"), ["line_id"]).matching(existing_ids_df),
            ["line_id"],
        )
        new_df = duplicate_ids.others(lines)
        map_concurrently(
            warehouse.spark,
            lambda table: warehouse.append(table, transforms[table](new_df), load_id),
            transforms,
        )

    for table, transform in transforms.items():
        warehouse.create(table, transform(feed_df).schema)
    run_stream(warehouse, SALES_LOG.name, feed_df, write_batch, pace)
    return warehouse.read(SALES_LOG)


def _build_sales_log(lines: DataFrame) -> DataFrame:
    return move_columns_to_front(curate_sales(lines, keep=FEED_COLUMNS), FEED_COLUMNS)


def stream_daily_report(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Incrementally maintain the daily sales report, retracting an order's previous values when it is corrected."""
    report = IncrementalReport(warehouse, LIVE_REPORT.name)
    report.start()
    feed_df = read_feed_stream(warehouse.spark, folder, schemas.SALES_FEED, pace)
    run_stream(warehouse, report.table.name, feed_df, report.apply, pace)
    return report.read()


def stream_load_monitor(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain an audit table counting redelivered, rejected, late and unpriced lines per ``sent_at`` hour.

    Each micro-batch is appended to the arrivals table sorted by hour, and only the affected hours are recomputed.
    """
    is_accepted = drop_reason().isNull()
    arrivals_df = read_feed_stream(
        warehouse.spark, folder, schemas.SALES_FEED, pace
    ).select(
        "line_id",
        expr(
            "timestampadd(HOUR, hour(sent_at), CAST(date(sent_at) AS timestamp_ntz)) AS hour_start"
        ),
        is_accepted.alias("is_accepted"),
        (is_accepted & expr("order_date < date(sent_at)")).alias("is_late"),
        (is_accepted & is_price_imputed()).alias("is_unpriced"),
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        counts_df = _deduplicate_with_counts(batch_df).sortWithinPartitions(
            "hour_start"
        )
        hour_filter = build_period_filter(
            warehouse.append(FEED_ARRIVALS, counts_df, load_id), "hour_start"
        )
        replace_periods(
            warehouse,
            FEED_AUDIT,
            hour_filter,
            _build_hourly_audit(warehouse.read(FEED_ARRIVALS).filter(hour_filter)),
        )

    warehouse.create(
        FEED_AUDIT, _build_hourly_audit(_deduplicate_with_counts(arrivals_df)).schema
    )
    run_stream(warehouse, FEED_AUDIT.name, arrivals_df, write_batch, pace)
    return warehouse.read(FEED_AUDIT)


def _deduplicate_with_counts(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy(*arrivals_df.columns).agg(count("*").alias("copies"))


def _build_hourly_audit(counts_df: DataFrame) -> DataFrame:
    lines = counts_df.groupBy(*counts_df.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return lines.groupBy("hour_start").agg(
        F.sum("copies").alias("rows_read"),
        expr("sum(copies - 1) AS redelivered_rows"),
        count_if(~col("is_accepted")).alias("rejected_lines"),
        count_if("is_accepted").alias("accepted_lines"),
        count_if("is_late").alias("late_lines"),
        count_if("is_unpriced").alias("unpriced_lines"),
    )
