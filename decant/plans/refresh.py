"""Rebuild the raw, curated and business layers from the input files."""

import logging
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from decant.functions.churn import HIGH_RISK
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE, Pipeline, Source
from decant.plans.ingest import load_deliveries
from decant.session import map_concurrently, temporary_checkpoints
from decant.sources.deliveries import InputFiles
from decant.storage import Warehouse

logger = logging.getLogger(__name__)

# The expression summed for each relation's control total, used to reconcile against the source systems.
_CONTROL_TOTALS = {
    BANK_PIPELINE.source.raw: "total_trans_amt",
    BANK_PIPELINE.curated: "is_churned",
    BANK_PIPELINE.view: f"churn_risk_level = '{HIGH_RISK}'",
    SALES_PIPELINE.source.raw: "quantity",
    SALES_PIPELINE.curated: "sales",
    SALES_PIPELINE.view: "total_sales",
}


class NoInputFilesError(LookupError):
    """Raised when the input folder for a table rebuild contains no files."""


def full_refresh(
    warehouse: Warehouse,
    json_folder: str,
    workbook_folder: str,
    allow_empty: bool = False,
) -> DataFrame:
    """Rebuild both pipelines from all files under the two folders and return :func:`compute_control_totals`."""
    refresh(
        warehouse,
        {BANK_PIPELINE: json_folder, SALES_PIPELINE: workbook_folder},
        allow_empty,
    )
    return compute_control_totals(warehouse, [BANK_PIPELINE, SALES_PIPELINE])


def refresh(
    warehouse: Warehouse, folders: Mapping[Pipeline, str], allow_empty: bool = False
) -> None:
    """Reset and load each pipeline's raw table, then replace its curated table and publish its view.

    Pipelines run concurrently, one stage at a time, and the first failure aborts the run. Curated tables are
    not modified until all loads succeed, so readers still see the previous data. Resetting raw first makes
    the refresh idempotent, whether the previous run completed or was interrupted.
    """
    reload_raw(
        warehouse,
        {pipeline.source: folder for pipeline, folder in folders.items()},
        allow_empty,
    )
    rebuild_curated_and_views(warehouse, folders)


def reload_raw(
    warehouse: Warehouse, folders: Mapping[Source, str], allow_empty: bool = False
) -> None:
    """Reset each source's raw table and load every file under its folder.

    An empty folder is more likely a mistake than an intentional truncation, so it raises
    :class:`NoInputFilesError` before any table is modified, unless ``allow_empty`` is set.
    """
    spark = warehouse.spark
    files_by_source = {
        source: InputFiles(spark, folder) for source, folder in folders.items()
    }
    if not allow_empty and (
        empty_paths := [
            files.path for files in files_by_source.values() if files.is_empty
        ]
    ):
        raise NoInputFilesError(
            f"No delivered file was found under {', '.join(empty_paths)}."
        )

    warehouse.create_layers()
    logger.info("Resetting the raw layer.")
    map_concurrently(
        spark, lambda source: _reset_source(warehouse, source), files_by_source
    )
    logger.info("Loading the delivered files.")
    map_concurrently(
        spark,
        lambda source: load_deliveries(warehouse, source, files_by_source[source]),
        files_by_source,
    )


def rebuild_curated_and_views(
    warehouse: Warehouse, pipelines: Collection[Pipeline]
) -> None:
    """Rebuild the pipelines' curated tables from the current raw data, then publish their views."""
    logger.info("Replacing the curated layer.")
    map_concurrently(
        warehouse.spark,
        lambda pipeline: rebuild_curated(warehouse, pipeline),
        pipelines,
    )
    logger.info("Publishing the business layer.")
    for pipeline in pipelines:
        warehouse.publish(pipeline.view)


def rebuild_curated(warehouse: Warehouse, pipeline: Pipeline) -> DataFrame:
    """Rebuild a pipeline's curated table from raw and its stored changes. On failure, the existing table is kept."""
    raw_table = pipeline.source.raw
    version = warehouse.version_of(raw_table)
    load_ids = warehouse.loads(raw_table)
    with temporary_checkpoints(warehouse.spark):
        return warehouse.replace(
            pipeline.curated,
            pipeline.curate(read_raw_with_changes(warehouse, pipeline)),
            version,
            load_ids,
        )


def curate_incrementally(warehouse: Warehouse, pipeline: Pipeline) -> None:
    """Curate only new raw loads, falling back to a full rebuild if raw was reset or replaced since the last run."""
    raw_table = pipeline.source.raw
    curated_table = pipeline.curated
    if not warehouse.exists(curated_table) or warehouse.note_of(
        curated_table
    ) != warehouse.version_of(raw_table):
        rebuild_curated(warehouse, pipeline)
        return
    for load_id in sorted(
        set(warehouse.loads(raw_table)) - set(warehouse.loads(curated_table))
    ):
        unchanged_df = pipeline.feed.unchanged(
            warehouse, warehouse.read_loads(raw_table, [load_id])
        )
        warehouse.append(curated_table, pipeline.curate(unchanged_df), load_id)


def read_raw_with_changes(warehouse: Warehouse, pipeline: Pipeline) -> DataFrame:
    """Read a pipeline's raw rows, including lineage columns, with all merged changes applied."""
    return pipeline.feed.applied_to(
        warehouse, warehouse.read_traced(pipeline.source.raw)
    )


def compute_control_totals(
    warehouse: Warehouse, pipelines: Iterable[Pipeline]
) -> DataFrame:
    """Compute the row count and control total of each table and view from the published data."""
    totals_dfs = (
        warehouse.read(relation).selectExpr(
            f"'{relation.layer}.{relation.name}' AS relation",
            "count(*) AS row_count",
            f"nvl(sum(double({_CONTROL_TOTALS[relation]})), 0) AS control_total",
        )
        for pipeline in pipelines
        for relation in (pipeline.source.raw, pipeline.curated, pipeline.view)
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def _reset_source(warehouse: Warehouse, source: Source) -> None:
    """Truncate the source's tables, starting with the audit so that it never lists a file whose rows are gone."""
    for table in filter(
        warehouse.exists,
        (source.audit, source.rejected, source.ledger, source.withdrawn),
    ):
        warehouse.reset(table, warehouse.read(table).schema)
    warehouse.reset(source.raw, source.schema)
