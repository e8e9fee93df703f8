"""Restatements of the daily report caused by new and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from decant.changes.feeds import (
    FEED_COLUMNS,
    get_latest_versions,
    get_lines_for_versions,
)
from decant.plans.business import REPORT_KEYS
from decant.plans.curated import AMOUNT_TOLERANCE, SALES_INPUT_COLUMNS, curate_sales


def as_feed_lines(raw_df: DataFrame) -> DataFrame:
    """Convert raw lines to the journal schema, with null ``line_id`` and ``sent_at``."""
    return raw_df.selectExpr(
        *SALES_INPUT_COLUMNS,
        "bigint(NULL) AS line_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at"
    )


def compute_report_restatements(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the daily report rows that the feed adds, removes or restates, with old and new values.

    Each line is flagged with the reports it belongs to, so both reports are aggregated in a single pass.
    """
    latest_versions = get_latest_versions(feed_df)
    raw_lines_df = latest_versions.attach(raw_df.select(*SALES_INPUT_COLUMNS))
    feed_lines_df = get_lines_for_versions(
        latest_versions, feed_df.select(*SALES_INPUT_COLUMNS, *FEED_COLUMNS)
    )
    lines_df = raw_lines_df.selectExpr(
        *SALES_INPUT_COLUMNS, "true AS in_old", "latest_sent_at IS NULL AS in_new"
    ).union(
        feed_lines_df.selectExpr(
            *SALES_INPUT_COLUMNS, "false AS in_old", "true AS in_new"
        )
    )
    totals_df = (
        curate_sales(lines_df, keep=["in_old", "in_new"])
        .groupBy(*REPORT_KEYS)
        .agg(
            count_if("in_old").alias("old_count"),
            count_if("in_new").alias("new_count"),
            expr("sum(sales) FILTER (WHERE in_old) AS old_sales"),
            expr("sum(sales) FILTER (WHERE in_new) AS new_sales"),
        )
    )
    old_sales = col("old_sales")
    new_sales = col("new_sales")
    totals_match = old_sales.eqNullSafe(new_sales) | (
        F.abs(old_sales - new_sales) <= AMOUNT_TOLERANCE
    )
    change_kind = (
        when(col("old_count") == 0, "added")
        .when(col("new_count") == 0, "removed")
        .when((col("old_count") == col("new_count")) & totals_match, None)
        .otherwise("restated")
    )
    return totals_df.select(
        *REPORT_KEYS,
        change_kind.alias("change_kind"),
        "old_count",
        "new_count",
        old_sales,
        new_sales
    ).filter("change_kind IS NOT NULL")
