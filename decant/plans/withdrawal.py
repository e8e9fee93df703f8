"""Roll back incorrectly loaded files from all three layers without re-reading any input files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from decant.operators.lookup import Lookup
from decant.plans.branches import Pipeline, Source
from decant.plans.ingest import LOADED, WITHDRAWN, update_ledger
from decant.plans.refresh import compute_control_totals, rebuild_curated
from decant.session import map_concurrently, materialize, temporary_checkpoints
from decant.storage import Warehouse


def roll_back_files(
    warehouse: Warehouse, pipeline: Pipeline, files_df: DataFrame
) -> DataFrame:
    """Delete the rows loaded from the given ``file_id`` values, keeping identical rows from other files.

    Returns all files rolled back so far with their ``rows_withdrawn``. This log is written first and each table
    is updated atomically, so an interrupted rollback is safe to retry. The files remain in the audit table so
    that incremental ingestion skips them; a full refresh reloads any that are still in the folder.
    """
    source = pipeline.source
    with temporary_checkpoints(warehouse.spark):
        rollback_lookup = Lookup(
            files_df.select("file_id").distinct().withColumn("is_withdrawn", lit(True)),
            ["file_id"],
        )
        raw_df = warehouse.read_traced(source.raw)
        matched_df = rollback_lookup.matching(raw_df.select("file_id")).selectExpr(
            "file_id", "1 AS rows"
        )
        by_file = matched_df.union(
            rollback_lookup.table.selectExpr("file_id", "0")
        ).groupBy("file_id")
        counts_df = by_file.agg(F.sum("rows").alias("rows_withdrawn"))
        warehouse.create(source.withdrawn, counts_df.schema)
        warehouse.append(
            source.withdrawn,
            counts_df.join(warehouse.read(source.withdrawn), "file_id", "left_anti"),
        )

        warehouse.replace(
            source.raw, rollback_lookup.others(raw_df).select(*raw_df.columns)
        )
        rebuild_curated(warehouse, pipeline)
        is_rolled_back = col("is_withdrawn") & (col("status") == LOADED)
        new_values = {"status": WITHDRAWN, "rows_loaded": 0}
        updates = {
            name: when(is_rolled_back, value).otherwise(col(name))
            for name, value in new_values.items()
        }
        audit_df = rollback_lookup.attach(warehouse.read(source.audit))
        warehouse.replace(
            source.audit, audit_df.withColumns(updates).drop("is_withdrawn")
        )
    if warehouse.exists(source.ledger):
        update_ledger(warehouse, source)
    return warehouse.read(source.withdrawn)


def roll_back_duplicate_files(
    warehouse: Warehouse, pipelines: Collection[Pipeline]
) -> DataFrame:
    """Roll back all duplicate files and return each relation's row count and control total before and after."""

    def roll_back_duplicates(pipeline: Pipeline) -> None:
        roll_back_files(
            warehouse, pipeline, find_duplicate_files(warehouse, pipeline.source)
        )

    before_df = materialize(compute_control_totals(warehouse, pipelines)).toDF(
        "relation", "old_row_count", "old_control_total"
    )
    map_concurrently(warehouse.spark, roll_back_duplicates, pipelines)
    after_df = compute_control_totals(warehouse, pipelines).toDF(
        "relation", "new_row_count", "new_control_total"
    )
    metric_columns = (
        "old_row_count",
        "new_row_count",
        "old_control_total",
        "new_control_total",
    )
    return before_df.join(after_df, "relation").select("relation", *metric_columns)


def find_duplicate_files(warehouse: Warehouse, source: Source) -> DataFrame:
    """Return ``file_id`` and ``copy_of`` for each audited file whose content and layout match an earlier file."""
    audit_df = warehouse.read(source.audit).select(
        "file_id", "received_at", "fingerprint"
    )
    originals_df = audit_df.groupBy("fingerprint").agg(
        expr("min_by(file_id, (received_at, file_id)) AS copy_of"),
        count("*").alias("files"),
    )
    duplicates_df = Lookup(originals_df.filter("files > 1"), ["fingerprint"]).matching(
        audit_df
    )
    return duplicates_df.filter("file_id != copy_of").select("file_id", "copy_of")
