"""Individual pipeline steps exposed as named queries, for inspecting each transformation in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from decant.functions import churn, products
from decant.functions.dates import iso_date
from decant.functions.numbers import try_number
from decant.operators.columns import filter_not_null
from decant.plans import business
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE
from decant.plans.curated import (
    SALES_INPUT_COLUMNS,
    SALES_KEYS,
    curate_sales,
    is_price_imputed,
)
from decant.plans.raw import (
    RAW_CLIENTS,
    RAW_SALES,
    append_raw,
    reset_raw,
    create_warehouse_from_datasets,
)
from decant.plans.refresh import rebuild_curated
from decant.plans.sheet_dates import repair_sheet_dates
from decant.sources import datasets
from decant.storage import Warehouse


def raw_table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset and reload the raw client table. The result contains each input record once."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_layers()
    clients_df = datasets.RAW_CLIENTS.read(spark, data_dir)
    append_raw(warehouse, RAW_CLIENTS, clients_df)
    reset_raw(warehouse, RAW_CLIENTS)
    return append_raw(warehouse, RAW_CLIENTS, clients_df)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table by its layer-qualified name."""
    return create_warehouse_from_datasets(spark, data_dir, RAW_SALES).read(RAW_SALES)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the curated sales table with a version that also includes product codes and quantities."""
    warehouse = create_warehouse_from_datasets(spark, data_dir, RAW_SALES)
    rebuild_curated(warehouse, SALES_PIPELINE)
    return warehouse.replace(
        SALES_PIPELINE.curated,
        curate_sales(warehouse.read(RAW_SALES), keep=["product_id", "quantity"]),
    )


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn risk view over an empty table, rebuild the table, then read the view."""
    warehouse = create_warehouse_from_datasets(spark, data_dir, RAW_CLIENTS)
    warehouse.reset(
        BANK_PIPELINE.curated, BANK_PIPELINE.curate(warehouse.read(RAW_CLIENTS)).schema
    )
    warehouse.publish(BANK_PIPELINE.view)
    rebuild_curated(warehouse, BANK_PIPELINE)
    return warehouse.read(BANK_PIPELINE.view)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six raw sales columns used by curation, pruning names, addresses and point-of-sale notes."""
    return datasets.RAW_SALES.read(spark, data_dir).select(*SALES_INPUT_COLUMNS)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales lines that have both an order ID and an order date."""
    return filter_not_null(datasets.RAW_SALES.read(spark, data_dir), SALES_KEYS)


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the sheet rows whose date cell parses to a valid date."""
    return repair_sheet_dates(datasets.SHEET_ROWS.read(spark, data_dir)).rows.drop(
        "column_kind"
    )


def date_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each non-null ``date_time`` in the sheet rows as ``YYYY-MM-DD``, discarding the time of day."""
    df = filter_not_null(datasets.SHEET_ROWS.read(spark, data_dir), ["date_time"])
    return df.select(
        "sheet_id", "row_no", iso_date(col("date_time")).alias("order_date")
    )


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client record's attrition status and derived churn flag."""
    clients_df = datasets.RAW_CLIENTS.read(spark, data_dir)
    return clients_df.select(
        "clientnum", "attrition_flag", churn.is_churned().alias("is_churned")
    )


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client record's card utilization, inactive months and derived churn risk level."""
    return datasets.RAW_CLIENTS.read(spark, data_dir).select(
        "clientnum",
        "avg_utilization_ratio",
        "months_inactive_12_mon",
        churn.risk_level().alias("churn_risk_level"),
    )


def code_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's product code into type (first character), roast (second) and size (remainder)."""
    code = _product_code_segments()
    return _select_line_columns(
        spark,
        data_dir,
        code.type.alias("type_code"),
        code.roast.alias("roast_code"),
        code.size.alias("size_code"),
    )


def decode_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line's coffee type from the first character of its product code."""
    return _select_line_columns(
        spark,
        data_dir,
        products.coffee_type(_product_code_segments().type).alias("coffee_type"),
    )


def decode_roast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line's roast from the second character of its product code."""
    return _select_line_columns(
        spark,
        data_dir,
        products.roast_type(_product_code_segments().roast).alias("roast_type"),
    )


def parse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's size from its product code suffix; non-numeric suffixes yield null."""
    return _select_line_columns(
        spark, data_dir, try_number(_product_code_segments().size).alias("size")
    )


def impute_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing unit prices with the coffee type's fallback price and flag the imputed lines."""
    return _select_line_columns(
        spark, data_dir, _imputed_unit_price().alias("unit_price"), is_price_imputed()
    )


def line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's amount as its unit price (original or imputed) times its quantity."""
    quantity = col("quantity")
    return _select_line_columns(
        spark,
        data_dir,
        quantity,
        products.line_amount(_imputed_unit_price(), quantity).alias("sales"),
    )


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per day and coffee type."""
    return _select_report_measure(spark, data_dir, "total_sales")


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per day and coffee type."""
    return _select_report_measure(spark, data_dir, "transaction_count")


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted average price per day and coffee type."""
    return _select_report_measure(spark, data_dir, "avg_price")


def _product_code_segments() -> products.CodeSegments:
    return products.split_product_code(col("product_id"))


def _imputed_unit_price() -> Column:
    return products.unit_price(col("unit_price"), _product_code_segments().type)


def _select_line_columns(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return datasets.RAW_SALES.read(spark, data_dir).select(
        "order_id", "product_id", *columns
    )


def _select_report_measure(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    report_df = business.daily_sales_report(
        curate_sales(datasets.RAW_SALES.read(spark, data_dir))
    )
    return report_df.select(*business.REPORT_KEYS, measure)
