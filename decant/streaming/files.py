"""Streaming ingestion and curation of source files, with row-level lineage to the file and record.

The streams write to the same raw and curated tables as a batch refresh, so the business views stay up to date.
"""

from pyspark.sql import DataFrame

from decant.operators.columns import move_columns_to_front
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE, Pipeline
from decant.plans.business import customer_churn_risk
from decant.plans.ingest import report_skipped
from decant.plans.refresh import curate_incrementally
from decant.sources.deliveries import InputFiles, stream_listing
from decant.storage import Warehouse
from decant.streaming.new_files import load_unaudited
from decant.streaming.runner import TriggerConfig, run_stream


def stream_workbooks(
    warehouse: Warehouse,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
    branch: Pipeline = SALES_PIPELINE,
) -> DataFrame:
    """Ingest and curate incoming workbooks, and return all curated sales lines with file ID and row number."""
    sales_df = _stream_files(warehouse, branch, folder, pace)
    return sales_df.selectExpr(
        "file_id", "int(record_key) AS row_no", *warehouse.read(branch.curated).columns
    )


def stream_bank_json(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Ingest and curate incoming client files, and return all records with file ID, record key and risk level."""
    lineage_cols = ["file_id", "record_key"]
    return move_columns_to_front(
        customer_churn_risk(
            _stream_files(warehouse, BANK_PIPELINE, folder, pace), keep=lineage_cols
        ),
        lineage_cols,
    )


def _stream_files(
    warehouse: Warehouse, branch: Pipeline, folder: str, pace: TriggerConfig
) -> DataFrame:
    """Append each micro-batch's accepted files to the raw and curated tables, and quarantine rejected files.

    Spark's file source skips empty and hidden files, so these are checked for once at each startup.
    """
    spark, source = warehouse.spark, branch.source

    def write_batch(listing_df: DataFrame, _: str) -> None:
        load_unaudited(warehouse, source, listing_df)
        curate_incrementally(warehouse, branch)

    input_files = InputFiles(spark, folder)
    report_skipped(warehouse, source, input_files)
    warehouse.create(source.raw, source.schema)
    load_unaudited(warehouse, source, input_files.empty_files())
    curate_incrementally(warehouse, branch)
    warehouse.publish(branch.view)
    # Resetting the raw table may drop files the stream already processed, so a reset starts a new checkpoint.
    stream_name = f"{source.raw.name}-v{warehouse.version_of(source.raw)}"
    run_stream(
        warehouse,
        stream_name,
        stream_listing(spark, folder, pace.files_per_batch),
        write_batch,
        pace,
    )
    return warehouse.read_traced(branch.curated)
