"""Parquet datasets read by the named queries.

A dataset is the file or folder ``<data_dir>/<name>.parquet``. ``data_dir`` can also be a warehouse
location, in which case its raw tables are used as the datasets.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from decant import schemas
from decant.storage import Table, Warehouse


class Dataset(NamedTuple):
    """A Parquet file or folder with an explicit schema."""

    name: str
    schema: StructType

    def path(self, spark: SparkSession, data_dir: str) -> str:
        """Return the path of the raw warehouse table if it exists, otherwise the standalone Parquet path."""
        warehouse = Warehouse(spark, data_dir)
        table = Table("raw", self.name)
        return (
            warehouse.path_of(table)
            if warehouse.exists(table)
            else f"{data_dir}/{self.name}.parquet"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset using its schema."""
        return spark.read.schema(self.schema).parquet(
            self.path(spark, data_dir), recursiveFileLookup=True
        )


RAW_SALES = Dataset("coffee_sales_raw", schemas.SALES)
RAW_CLIENTS = Dataset("bank_churners_raw", schemas.CLIENTS)
SALES_FEED = Dataset("coffee_sales_feed", schemas.SALES_FEED)
CLIENT_FEED = Dataset("bank_churners_feed", schemas.CLIENT_FEED)
SHEET_ROWS = Dataset("coffee_sheet_rows", schemas.SHEET_ROWS)
WORKBOOK_ARCHIVE = Dataset("coffee_workbooks", schemas.WORKBOOK_ARCHIVE)
JSON_ARCHIVE = Dataset("bank_json_files", schemas.JSON_ARCHIVE)

ALL = (
    RAW_SALES,
    RAW_CLIENTS,
    SALES_FEED,
    CLIENT_FEED,
    SHEET_ROWS,
    WORKBOOK_ARCHIVE,
    JSON_ARCHIVE,
)
