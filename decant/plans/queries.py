"""Layer jobs exposed as named queries over a dataset folder (see :mod:`decant.sources.datasets`).

Queries that write tables create a new warehouse in the session's shared folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from decant.functions import dates
from decant.plans import scans
from decant.plans.branches import (
    BANK_PIPELINE,
    BANK_JSON,
    SALES_PIPELINE,
    SALES_WORKBOOKS,
    Source,
)
from decant.plans.curated import curate_sales
from decant.plans.raw import RAW_SALES, append_raw, create_warehouse_from_datasets
from decant.plans.refresh import rebuild_curated
from decant.plans.sheet_dates import repair_sheet_dates
from decant.session import materialize, repartition_if_small
from decant.sources import datasets
from decant.storage import Warehouse


def curated_coffee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild curated sales from raw: drop lines with null keys, decode product codes and compute prices."""
    return rebuild_curated(
        create_warehouse_from_datasets(spark, data_dir, SALES_PIPELINE.source.raw),
        SALES_PIPELINE,
    )


def curated_bank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated client table from raw, converting the attrition status to a churn flag."""
    return rebuild_curated(
        create_warehouse_from_datasets(spark, data_dir, BANK_PIPELINE.source.raw),
        BANK_PIPELINE,
    )


def curated_sales_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate sales, also parsing roast and size from hyphenated product codes such as ``R-M-1``."""
    return curate_sales(datasets.RAW_SALES.read(spark, data_dir), layout="delimited")


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, line count and average price per day and coffee type from the published view."""
    warehouse = create_warehouse_from_datasets(
        spark, data_dir, SALES_PIPELINE.source.raw
    )
    rebuild_curated(warehouse, SALES_PIPELINE)
    return warehouse.publish(SALES_PIPELINE.view)


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client record with its churn risk level from the published view."""
    warehouse = create_warehouse_from_datasets(
        spark, data_dir, BANK_PIPELINE.source.raw
    )
    rebuild_curated(warehouse, BANK_PIPELINE)
    return warehouse.publish(BANK_PIPELINE.view)


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the entire sales feed to the raw sales table without deduplicating, and return the table."""
    warehouse = Warehouse.scratch(spark)
    append_raw(warehouse, RAW_SALES, datasets.RAW_SALES.read(spark, data_dir))
    return append_raw(
        warehouse, RAW_SALES, datasets.SALES_FEED.read(spark, data_dir), extra="drop"
    )


def table_replace_under_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report view's rows before and after its underlying table is replaced to include the feed."""
    warehouse = create_warehouse_from_datasets(spark, data_dir, RAW_SALES)
    rebuild_curated(warehouse, SALES_PIPELINE)
    before_df = materialize(warehouse.publish(SALES_PIPELINE.view))
    feed_df = datasets.SALES_FEED.read(spark, data_dir).drop("line_id", "sent_at")
    warehouse.replace(
        SALES_PIPELINE.curated,
        curate_sales(warehouse.read(RAW_SALES).unionByName(feed_df)),
    )
    after_df = warehouse.read(SALES_PIPELINE.view)
    return before_df.selectExpr("'before' AS stage", "*").unionByName(
        after_df.selectExpr("'after' AS stage", "*")
    )


def serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each non-null ``date_serial`` in the sheet rows to a date; invalid serials yield null."""
    df = datasets.SHEET_ROWS.read(spark, data_dir).filter("date_serial IS NOT NULL")
    return df.select(
        "sheet_id",
        "row_no",
        dates.serial_to_date(col("date_serial")).alias("order_date"),
    )


def text_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-null ``date_text`` in the sheet rows; text that matches no supported format yields null."""
    df = datasets.SHEET_ROWS.read(spark, data_dir).filter("date_text IS NOT NULL")
    return df.select(
        "sheet_id", "row_no", dates.text_to_date(col("date_text")).alias("order_date")
    )


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dates to ISO format based on each sheet's ``column_kind``, dropping rows with invalid dates."""
    df = repair_sheet_dates(datasets.SHEET_ROWS.read(spark, data_dir)).rows
    iso_date = dates.iso_date(col("order_date")).alias("order_date")
    return df.select("sheet_id", "row_no", "order_id", "column_kind", iso_date)


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived file's headers to snake-case column names, flagging empty names and collisions."""
    return _scan_archives(spark, data_dir, scans.header_names)


def source_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each archived file."""
    return _scan_archives(spark, data_dir, scans.column_types)


def source_misfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived values that cannot be cast to their declared type, with their file ID and record key."""
    return _scan_archives(spark, data_dir, scans.misfit_values)


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in the archived files by month, relative to the declared schema."""
    return _scan_archives(spark, data_dir, scans.schema_drift)


def _scan_archives(
    spark: SparkSession, data_dir: str, scan: Callable[[Source, DataFrame], DataFrame]
) -> DataFrame:
    bank_df, sales_df = (
        scan(source, repartition_if_small(archive.read(spark, data_dir))).select(
            lit(source.name).alias("source"), "*"
        )
        for source, archive in (
            (BANK_JSON, datasets.JSON_ARCHIVE),
            (SALES_WORKBOOKS, datasets.WORKBOOK_ARCHIVE),
        )
    )
    return bank_df.unionByName(sales_df)
