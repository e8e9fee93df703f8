"""Data quality checks exposed as named queries over a dataset directory (see :mod:`decant.sources.datasets`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from decant.plans.branches import SALES_PIPELINE
from decant.plans.raw import create_warehouse_from_datasets
from decant.plans.refresh import rebuild_curated
from decant.quality import clients, repairs, sales
from decant.quality.profile import profile_columns
from decant.quality.reconciliation import reconcile_layers
from decant.sources.datasets import RAW_CLIENTS, RAW_SALES
from decant.storage import Warehouse


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales lines dropped by curation and return them with their drop reasons."""
    return sales.quarantine_sales(
        create_warehouse_from_datasets(spark, data_dir, SALES_PIPELINE.source.raw)
    )


def order_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undated sales lines, filling in the date when the order's dated lines all agree."""
    return repairs.repair_order_dates(RAW_SALES.read(spark, data_dir))


def price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced at 20 or more times the product's median, with the overstated sales amount."""
    return repairs.find_price_outliers(RAW_SALES.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each layer and return its monthly line counts and sales. Raises if the layers do not reconcile."""
    warehouse = create_warehouse_from_datasets(
        spark, data_dir, SALES_PIPELINE.source.raw
    )
    rebuild_curated(warehouse, SALES_PIPELINE)
    warehouse.publish(SALES_PIPELINE.view)
    return reconcile_layers(warehouse)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values, ranges and string lengths for every column of both raw tables."""
    sales_profile, clients_profile = (
        profile_columns(dataset.read(spark, data_dir)).select(
            lit(dataset.name).alias("table_name"), "*"
        )
        for dataset in (RAW_SALES, RAW_CLIENTS)
    )
    return sales_profile.unionByName(clients_profile)


def product_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product code in use can be parsed and, if not, which repair would fix it."""
    return sales.audit_product_codes(RAW_SALES.read(spark, data_dir))


def price_imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue derived from fallback prices and compare those prices with the ones charged."""
    return sales.price_imputation_impact(RAW_SALES.read(spark, data_dir))


def stated_sales_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose stated and computed amounts differ by more than half a cent."""
    return sales.find_stated_sales_mismatches(RAW_SALES.read(spark, data_dir))


def dedupe_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated raw sales lines and their occurrence counts, leaving the raw table unchanged."""
    deduplicated = sales.deduplicate_lines(RAW_SALES.read(spark, data_dir))
    return Warehouse.scratch(spark).replace(sales.DISTINCT_SALES, deduplicated)


def bank_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate client numbers and the fields in which their records conflict."""
    return clients.find_key_conflicts(RAW_CLIENTS.read(spark, data_dir))


def bank_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client records failing each validation rule, and store valid and invalid records separately."""
    return clients.validate_records(
        Warehouse.scratch(spark), RAW_CLIENTS.read(spark, data_dir)
    )
