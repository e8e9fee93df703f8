"""Ingest files without a declared schema, using schema evolution to add new columns as they appear."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from decant.operators.lookup import Lookup
from decant.plans.branches import Source
from decant.plans.ingest import report_skipped
from decant.session import map_concurrently, default_settings, run_concurrently
from decant.sources import blocks
from decant.sources.deliveries import (
    DECODING_SETTINGS,
    InputFiles,
    get_file_read_settings,
)
from decant.sources.readers import collect_column_names
from decant.sources.values import KINDS
from decant.storage import Table, Warehouse
from decant.storage.scratch import scratch_tables

# A table needs at least one column, so this all-null placeholder is used until a file provides one.
_NO_COLUMNS = "_no_columns"


def ingest_all_columns(
    warehouse: Warehouse, folders: Mapping[Source, str]
) -> DataFrame:
    """Refresh each source's :class:`EvolvingTable` from its folder and return per-file column usage."""

    def ingest_source(source: Source) -> DataFrame:
        table = EvolvingTable(warehouse, source)
        table.refresh(folders[source])
        return table.column_usage()

    return reduce(
        DataFrame.union, map_concurrently(warehouse.spark, ingest_source, folders)
    )


class EvolvingTable:
    """Stores a source's data as strings in ``raw.<source>_as_delivered``, without validating dates or values.

    New columns are appended in file arrival order, and existing columns keep their position. The lineage
    columns ``_file_id`` and ``_record_key`` cannot collide with a normalized snake-case name.
    """

    def __init__(self, warehouse: Warehouse, source: Source) -> None:
        table_name = f"{source.name}_as_delivered"
        self.table = Table(
            "raw", table_name, trace="_file_id bigint, _record_key string"
        )
        self.file_columns = Table("raw", f"{table_name}_columns")
        self.rejected = Table("raw", f"{table_name}_rejected")
        self._warehouse = warehouse
        self._source = source

    def refresh(self, folder: str) -> DataFrame:
        """Rebuild the table from all files under ``folder``, rejecting any that are unreadable or have bad headers."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        input_files = InputFiles(spark, folder)
        report_skipped(warehouse, self._source, input_files)
        with default_settings(spark, get_file_read_settings(spark)), scratch_tables(
            spark
        ) as scratch:
            with default_settings(spark, DECODING_SETTINGS):
                decoded_df = scratch.store(
                    self._source.file_format.decode(input_files.read())
                )
            checks_by_file = blocks.with_header_checks(decoded_df).groupBy(
                "file_id", "path"
            )
            reasons_df = checks_by_file.agg(
                coalesce(F.max("error"), blocks.file_header_error()).alias("reason")
            )
            rejected_df = warehouse.replace(
                self.rejected, reasons_df.filter("reason IS NOT NULL")
            )
            accepted_df = Lookup(rejected_df.select("file_id"), ["file_id"]).others(
                decoded_df
            )

            columns_df = scratch.store(
                blocks.list_file_columns(accepted_df, "received_at")
            )
            existing_names = self._names() if warehouse.exists(self.table) else []
            merged_names = list(
                dict.fromkeys(
                    existing_names
                    + collect_column_names(
                        columns_df, ["received_at", "file_id", "place"]
                    )
                )
            )
            ordered_names = sort_array(collect_list(struct("place", "name")))[
                "name"
            ].alias("names")
            run_concurrently(
                spark,
                lambda: warehouse.replace(
                    self.table, _blocks_to_rows(accepted_df, merged_names)
                ),
                lambda: warehouse.replace(
                    self.file_columns, columns_df.groupBy("file_id").agg(ordered_names)
                ),
            )
        return warehouse.read(self.table)

    def column_usage(self) -> DataFrame:
        """Return the file position, table position, row count and non-null count for each column of each file."""
        column_names = self._names()
        non_null_counts = (
            array(*map(count, column_names)).cast("array<bigint>").alias("values")
        )
        by_file = self._warehouse.read_traced(self.table).groupBy("_file_id")
        counts_df = by_file.agg(
            count("*").alias("rows"), non_null_counts
        ).withColumnRenamed("_file_id", "file_id")
        table_position = array_position(
            lit(column_names).cast("array<string>"), col("column_name")
        ).cast("int")
        return (
            self._warehouse.read(self.file_columns)
            .join(counts_df, "file_id", "left")
            .select("*", posexplode("names").alias("place", "column_name"))
            .select(
                lit(self._source.name).alias("source"),
                "file_id",
                "column_name",
                (col("place") + 1).alias("file_position"),
                table_position.alias("table_position"),
                zeroifnull("rows").alias("row_count"),
                zeroifnull(get("values", table_position - 1)).alias("value_count"),
            )
        )

    def _names(self) -> list[str]:
        return [
            name
            for name in self._warehouse.read(self.table).columns
            if name != _NO_COLUMNS
        ]


def _blocks_to_rows(blocks_df: DataFrame, column_names: list[str]) -> DataFrame:
    schema = StructType(
        [StructField(name, StringType()) for name in column_names or [_NO_COLUMNS]]
    )
    records_df = blocks.to_typed_records(blocks_df, schema, KINDS).filter(
        "record_key IS NOT NULL"
    )
    return records_df.selectExpr(
        "fields.*", "file_id AS _file_id", "record_key AS _record_key"
    )
