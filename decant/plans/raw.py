"""Raw layer: tables with declared schemas that are reset and appended to without any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from decant import schemas
from decant.operators.columns import ExtraColumns, conform_to_schema
from decant.sources.datasets import Dataset
from decant.storage import Table, Warehouse

RAW_SALES = Table("raw", "coffee_sales_raw", trace=schemas.FILE_LINEAGE)
RAW_CLIENTS = Table("raw", "bank_churners_raw", trace=schemas.FILE_LINEAGE)

DECLARED_SCHEMAS = {RAW_SALES: schemas.SALES, RAW_CLIENTS: schemas.CLIENTS}


def reset_raw(warehouse: Warehouse, table: Table) -> None:
    """Reset a raw table to an empty table with its declared schema."""
    warehouse.reset(table, DECLARED_SCHEMAS[table])


def append_raw(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    extra: ExtraColumns = "error",
    load_id: str | None = None,
) -> DataFrame:
    """Append rows to a raw table, matching columns by name, and return the full table. Duplicates are preserved.

    Missing columns are filled with null, and extra columns raise unless ``extra`` is ``"drop"``. If any value
    cannot be cast to its column type, the append fails and no rows are added.
    """
    warehouse.append(
        table, conform_to_schema(df, DECLARED_SCHEMAS[table], extra), load_id
    )
    return warehouse.read(table)


def create_warehouse_from_datasets(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared folder, mounting same-named datasets as raw ``tables`` without copying."""
    warehouse = Warehouse.scratch(spark)
    for table in tables:
        dataset = Dataset(table.name, DECLARED_SCHEMAS[table])
        warehouse.mount(table, dataset.path(spark, data_dir), dataset.schema)
    return warehouse
