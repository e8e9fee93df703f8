"""Command-line interface. Run ``python -m decant --help``, or pass ``decant/__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from decant import schemas
from decant.catalogue import get_named_queries
from decant.changes.merging import merge_feed
from decant.functions.dates import DEFAULT_FORMATS, NAMED_FORMATS
from decant.plans.backfill import backfill_sales
from decant.plans.branches import (
    BANK_PIPELINE,
    SALES_PIPELINE,
    Pipeline,
    build_sales_pipeline,
)
from decant.plans.evolving import ingest_all_columns
from decant.plans.ingest import ingest
from decant.plans.refresh import (
    compute_control_totals,
    rebuild_curated_and_views,
    refresh,
)
from decant.plans.withdrawal import find_duplicate_files, roll_back_files
from decant.quality.reconciliation import reconcile_layers
from decant.session import create_small_dataframe
from decant.storage import Warehouse
from decant.streaming import files, risk, sales
from decant.streaming.new_files import ingest_new_files
from decant.streaming.runner import TriggerConfig

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results depend on checkpoints; let Spark clean them up once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_VIEWS = {
    pipeline.view.name: pipeline.view for pipeline in (SALES_PIPELINE, BANK_PIPELINE)
}

_STREAMS = {
    "workbooks": files.stream_workbooks,
    "bank-json": files.stream_bank_json,
    "curated-sales": sales.stream_curated_sales,
    "daily-report": sales.stream_daily_report,
    "load-monitor": sales.stream_load_monitor,
    "current-risk": risk.stream_current_risk,
    "high-risk-alerts": risk.stream_high_risk_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result or write it to Parquet. Exit with an error on failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    if args.command in ("refresh", "ingest") and not _get_source_folders(args):
        parser.error("give --json, --workbooks or both")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("decant").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"decant {args.command}")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )
    result_df = args.run(spark, args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=120)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    folders = _get_source_folders(args)
    refresh(warehouse, folders, args.allow_empty)
    return compute_control_totals(warehouse, folders)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    folders = {
        pipeline.source: folder
        for pipeline, folder in _get_source_folders(args).items()
    }
    if args.all_columns:
        return ingest_all_columns(warehouse, folders)
    return (
        ingest_new_files(warehouse, folders)
        if args.new_only
        else ingest(warehouse, folders, args.load)
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    pipelines = [
        pipeline
        for pipeline in (BANK_PIPELINE, _build_sales_branch(args))
        if warehouse.exists(pipeline.source.raw)
    ]
    if not pipelines:
        raise LookupError(f"No raw table is stored in {warehouse.root.path}")
    rebuild_curated_and_views(warehouse, pipelines)
    return compute_control_totals(warehouse, pipelines)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return backfill_sales(
        _warehouse(spark, args), args.workbooks, _build_sales_branch(args)
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    pipeline = _build_sales_branch(args) if args.source == "sales" else BANK_PIPELINE
    if args.resends:
        return roll_back_files(
            warehouse, pipeline, find_duplicate_files(warehouse, pipeline.source)
        )
    return roll_back_files(
        warehouse,
        pipeline,
        create_small_dataframe(spark, list(zip(args.file_ids)), "file_id bigint"),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pipeline, schema = (
        (_build_sales_branch(args), schemas.SALES_FEED)
        if args.changes == "orders"
        else (BANK_PIPELINE, schemas.CLIENT_FEED)
    )
    feed_df = spark.read.schema(schema).parquet(args.feed, recursiveFileLookup=True)
    return merge_feed(_warehouse(spark, args), pipeline, feed_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trigger = TriggerConfig(args.files_per_batch, args.interval)
    extra_args = [_build_sales_branch(args)] if args.name == "workbooks" else []
    return _STREAMS[args.name](
        _warehouse(spark, args), args.folder, trigger, *extra_args
    )


def _view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _warehouse(spark, args).read(_VIEWS[args.name])


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reconcile_layers(_warehouse(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    rows = [
        (table.layer, table.name)
        for table in warehouse.tables()
        if table.key and warehouse.compact(table)
    ]
    return create_small_dataframe(spark, rows, "layer string, table_name string")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    rows = [
        (table.layer, table.name, path)
        for table in warehouse.tables()
        for path in warehouse.superseded(table)
    ]
    return create_small_dataframe(
        spark, rows, "layer string, table_name string, folder string"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_named_queries()[args.name](spark, args.data)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _build_sales_branch(args: argparse.Namespace) -> Pipeline:
    return build_sales_pipeline(
        [NAMED_FORMATS[name] for name in args.date_formats] or DEFAULT_FORMATS,
        args.code_layout,
    )


def _get_source_folders(args: argparse.Namespace) -> dict[Pipeline, str]:
    return {
        pipeline: folder
        for pipeline, folder in (
            (BANK_PIPELINE, args.json),
            (_build_sales_branch(args), args.workbooks),
        )
        if folder
    }


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    warehouse_options = argparse.ArgumentParser(
        add_help=False, parents=[output_options]
    )
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder that holds the three layers"
    )
    warehouse_options.add_argument(
        "--prefix",
        default="decant",
        help="the layers are the schemas PREFIX_raw and so on",
    )
    warehouse_options.add_argument(
        "--code-layout",
        choices=["positional", "delimited"],
        default="positional",
        help="RM1 or R-M-1",
    )
    warehouse_options.add_argument(
        "--date-formats",
        nargs="+",
        choices=NAMED_FORMATS,
        default=[],
        help="tried in this order",
    )
    source_options = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_options]
    )
    source_options.add_argument("--json", help="the folder of the bank's JSON files")
    source_options.add_argument("--workbooks", help="the folder of the sales workbooks")

    parser = argparse.ArgumentParser(
        prog="decant", description="Raw, curated and business layers on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, options: argparse.ArgumentParser, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[options], help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        source_options,
        "rebuild all layers from the delivered files",
    )
    refresh_parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="let a folder without files empty its tables",
    )

    ingest_modes = add_command(
        "ingest", _ingest, source_options, "append files to the raw layer"
    ).add_mutually_exclusive_group()
    ingest_modes.add_argument(
        "--new-only", action="store_true", help="load only new files, and skip resends"
    )
    ingest_modes.add_argument(
        "--all-columns",
        action="store_true",
        help="rebuild the tables that keep every column as text",
    )
    ingest_modes.add_argument(
        "--load",
        help="a name under which this run can be repeated without doubling rows",
    )

    add_command(
        "rebuild",
        _rebuild,
        warehouse_options,
        "rebuild the curated and business layers from the raw layer",
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        warehouse_options,
        "reload all workbooks under new settings and list what changes",
    )
    backfill_parser.add_argument("--workbooks", required=True)

    withdraw_parser = add_command(
        "withdraw",
        _withdraw,
        warehouse_options,
        "take loaded files back out of all layers",
    )
    withdraw_parser.add_argument("source", choices=["sales", "bank"])
    file_selection = withdraw_parser.add_mutually_exclusive_group(required=True)
    file_selection.add_argument(
        "--file-ids", nargs="+", type=int, help="as in the audit"
    )
    file_selection.add_argument(
        "--resends", action="store_true", help="all files that equal an earlier one"
    )

    merge_parser = add_command(
        "merge",
        _merge,
        warehouse_options,
        "merge a feed of changes into the curated table and its view",
    )
    merge_parser.add_argument("changes", choices=["orders", "clients"])
    merge_parser.add_argument(
        "--feed", required=True, help="a Parquet file or folder of changes"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        warehouse_options,
        "follow a folder into which files or feed batches arrive",
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("--folder", required=True)
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    add_command("view", _view, warehouse_options, "read a business view").add_argument(
        "name", choices=_VIEWS
    )
    add_command(
        "reconcile",
        _reconcile,
        warehouse_options,
        "fail unless the sales layers agree month by month",
    )
    add_command(
        "compact",
        _compact,
        warehouse_options,
        "fold merged changes into their tables' files, for faster reads",
    )
    add_command(
        "superseded",
        _superseded,
        warehouse_options,
        "list the folders of table versions that are no longer in use",
    )

    query_parser = add_command("query", _query, output_options, "run a named query")
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder of Parquet datasets, or a warehouse"
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser
