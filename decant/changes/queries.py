"""Named queries that run the change feed jobs on a data directory (see :mod:`decant.sources.datasets`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from decant.changes import clients, monitoring, orders, risk
from decant.changes.merging import merge_feed
from decant.changes.report import IncrementalReport
from decant.changes.star import SalesStar
from decant.plans import raw
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE
from decant.plans.refresh import rebuild_curated_and_views, rebuild_curated
from decant.session import map_concurrently, materialize
from decant.sources.datasets import CLIENT_FEED, RAW_CLIENTS, RAW_SALES, SALES_FEED
from decant.storage import Warehouse


def sales_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated sales after upserting the feed's new and corrected orders."""
    warehouse = raw.create_warehouse_from_datasets(spark, data_dir, raw.RAW_SALES)
    rebuild_curated(warehouse, SALES_PIPELINE)
    return merge_feed(warehouse, SALES_PIPELINE, SALES_FEED.read(spark, data_dir))


def bank_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated clients after merging the feed's inserts, updates and deletes."""
    warehouse = raw.create_warehouse_from_datasets(spark, data_dir, raw.RAW_CLIENTS)
    rebuild_curated(warehouse, BANK_PIPELINE)
    return merge_feed(warehouse, BANK_PIPELINE, CLIENT_FEED.read(spark, data_dir))


def business_views_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both views once and return their metrics after the initial load, the feed merge and a rebuild."""
    warehouse = raw.create_warehouse_from_datasets(
        spark, data_dir, raw.RAW_SALES, raw.RAW_CLIENTS
    )
    feeds = {
        SALES_PIPELINE: SALES_FEED.read(spark, data_dir),
        BANK_PIPELINE: CLIENT_FEED.read(spark, data_dir),
    }
    rebuild_curated_and_views(warehouse, feeds)
    loaded_df = _get_view_metrics(warehouse, "loaded")
    map_concurrently(
        spark, lambda pipeline: merge_feed(warehouse, pipeline, feeds[pipeline]), feeds
    )
    merged_df = _get_view_metrics(warehouse, "merged")
    map_concurrently(
        spark, lambda pipeline: rebuild_curated(warehouse, pipeline), feeds
    )
    reopened_warehouse = Warehouse(spark, warehouse.root.path, warehouse.prefix)
    return loaded_df.union(merged_df).union(
        _get_view_metrics(reopened_warehouse, "rebuilt")
    )


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales, apply the feed, and return the facts joined to the product and buyer dimensions."""
    star = SalesStar(Warehouse.scratch(spark))
    star.load(RAW_SALES.read(spark, data_dir))
    star.apply(SALES_FEED.read(spark, data_dir))
    star.check()
    return star.read()


def bank_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the client history (SCD Type 2): every record version with its validity period."""
    history_df = clients.build_client_history(CLIENT_FEED.read(spark, data_dir))
    return Warehouse.scratch(spark).replace(clients.CLIENT_HISTORY, history_df)


def daily_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report table from raw sales and update it incrementally from the feed."""
    warehouse = raw.create_warehouse_from_datasets(spark, data_dir, raw.RAW_SALES)
    report = IncrementalReport(warehouse, "current_daily_sales", raw.RAW_SALES)
    report.start()
    report.catch_up(SALES_FEED.read(spark, data_dir))
    return report.read()


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report rows that change when late and corrected orders are applied."""
    return orders.compute_report_restatements(
        RAW_SALES.read(spark, data_dir), SALES_FEED.read(spark, data_dir)
    )


def churn_risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client transitions between risk levels from the raw load to the end of the feed."""
    return risk.count_risk_transitions(
        RAW_CLIENTS.read(spark, data_dir), CLIENT_FEED.read(spark, data_dir)
    )


def churn_risk_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-end churn risk snapshot for each month in the feed."""
    return risk.compute_month_end_risk(
        RAW_CLIENTS.read(spark, data_dir), CLIENT_FEED.read(spark, data_dir)
    )


def sales_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly lag between order date and send date of sales lines, which shows when a report is final."""
    return monitoring.compute_feed_lateness(SALES_FEED.read(spark, data_dir))


def bank_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value changes and affected clients per month for each client field."""
    return monitoring.count_field_changes(CLIENT_FEED.read(spark, data_dir))


def bank_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each numeric measure between the raw load and the feed's latest client records."""
    return monitoring.measure_drift(
        RAW_CLIENTS.read(spark, data_dir), CLIENT_FEED.read(spark, data_dir)
    )


def _get_view_metrics(warehouse: Warehouse, stage: str) -> DataFrame:
    report_df = warehouse.read(SALES_PIPELINE.view).selectExpr(
        f"'{SALES_PIPELINE.view.name}' AS view_name",
        "order_date",
        "coffee_type AS label",
        "transaction_count AS row_count",
        "total_sales AS total",
    )
    risk_levels_df = warehouse.read(BANK_PIPELINE.view).selectExpr(
        f"'{BANK_PIPELINE.view.name}' AS view_name",
        "date(NULL) AS day",
        "churn_risk_level",
        "double(total_trans_ct) AS payments",
    )
    risk_totals_df = risk_levels_df.groupBy("view_name", "day", "churn_risk_level").agg(
        count("*"), F.sum("payments")
    )
    return materialize(
        report_df.union(risk_totals_df).select(lit(stage).alias("stage"), "*")
    )
