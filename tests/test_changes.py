"""Tests that change feed merges produce the same tables regardless of batching, ordering, replays or interruptions."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, pmod

from decant import schemas
from decant.changes import star
from decant.changes.merging import merge_feed
from decant.changes.report import IncrementalReport
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE
from decant.plans.raw import RAW_SALES, append_raw
from decant.plans.refresh import rebuild_curated_and_views
from decant.sources import datasets
from decant.sqlfiles import load_sql
from tests.builders import parse_date, create_df, reopen_warehouse, stopped_before, time
from tests.compare import assert_matches_sql, assert_same_rows

JANUARY = parse_date("2024-01-05")
FEBRUARY = parse_date("2024-02-05")
MARCH = parse_date("2024-03-05")


def split_feed(feed_df):
    """Split the feed into two batches, ignoring keys and timestamps so that changes arrive out of order."""
    return [
        feed_df.filter(pmod(F.hash(feed_df.columns[0]), 2) == bucket)
        for bucket in (0, 1)
    ]


def make_order_line(order_id, order_date, quantity=1, line_id=None, sent_on=1) -> dict:
    feed_metadata = {"line_id": line_id, "sent_at": time(f"2025-01-{sent_on:02d}")}
    return {
        "order_id": order_id,
        "order_date": order_date,
        "quantity": quantity,
        **feed_metadata,
    }


def start(warehouse, pipeline, raw_df) -> None:
    warehouse.append(pipeline.source.raw, raw_df)
    rebuild_curated_and_views(warehouse, [pipeline])


UPSERT_CASES = {
    "sales_order_upsert": (SALES_PIPELINE, datasets.RAW_SALES, datasets.SALES_FEED),
    "bank_customer_upsert": (BANK_PIPELINE, datasets.RAW_CLIENTS, datasets.CLIENT_FEED),
}


@pytest.mark.parametrize("statement", UPSERT_CASES)
def test_batched_merge_handles_interruption_and_replay(
    spark, warehouse, awkward_data, statement
):
    pipeline, raw_dataset, feed_dataset = UPSERT_CASES[statement]
    start(warehouse, pipeline, raw_dataset.read(spark, awkward_data))
    base_files = set(warehouse.read(pipeline.curated).inputFiles())
    first_batch_df, second_batch_df = split_feed(feed_dataset.read(spark, awkward_data))
    count_before_failure = merge_feed(warehouse, pipeline, first_batch_df).count()
    with stopped_before(pipeline.curated.name):
        merge_feed(warehouse, pipeline, second_batch_df)
    warehouse = reopen_warehouse(warehouse)
    assert warehouse.read(pipeline.curated).count() == count_before_failure
    merged_df = merge_feed(warehouse, pipeline, second_batch_df)
    assert (
        base_files < set(merged_df.inputFiles())
        and warehouse.version_of(pipeline.curated) == 1
    )
    warehouse.compact(pipeline.curated)
    assert_matches_sql(
        merge_feed(warehouse, pipeline, first_batch_df),
        load_sql(statement),
        awkward_data,
    )


def test_cancelled_order_stays_deleted_without_rewriting_partitions(spark, warehouse):
    start(
        warehouse,
        SALES_PIPELINE,
        create_df(
            spark,
            schemas.SALES,
            [make_order_line("gone", JANUARY), make_order_line("kept", MARCH)],
        ),
    )
    for change in (
        make_order_line("gone", None, line_id=2, sent_on=9),
        make_order_line("gone", FEBRUARY, line_id=1, sent_on=3),
    ):
        merged_df = merge_feed(
            warehouse, SALES_PIPELINE, create_df(spark, schemas.SALES_FEED, [change])
        )
    assert_same_rows(merged_df.select("order_id"), [("kept",)])
    assert all(
        "/v000001/" in path
        for path in warehouse.read(SALES_PIPELINE.curated).inputFiles()
    )


def test_late_arriving_update_does_not_restore_deleted_client(spark, warehouse):
    start(
        warehouse,
        BANK_PIPELINE,
        create_df(spark, schemas.CLIENTS, [{"clientnum": 1}, {"clientnum": 1}, {}]),
    )
    deletion = {
        "change_id": 1,
        "changed_at": time("2025-01-09"),
        "is_deleted": True,
        "clientnum": 1,
    }
    stale_update = {
        "change_id": 2,
        "changed_at": time("2025-01-03"),
        "is_deleted": False,
        "clientnum": 1,
    }
    for change in (deletion, stale_update):
        warehouse.compact(BANK_PIPELINE.curated)
        merged_df = merge_feed(
            warehouse, BANK_PIPELINE, create_df(spark, schemas.CLIENT_FEED, [change])
        )
    assert_same_rows(merged_df.select("clientnum"), [(None,)])


def test_surrogate_keys_are_stable_across_corrections_and_retries(spark, warehouse):
    sales_star = star.SalesStar(warehouse)
    raw_rows = [
        make_order_line("O1", MARCH) | {"customer_id": "m"},
        make_order_line("O2", MARCH) | {"customer_id": "z"},
        make_order_line("O3", MARCH),
    ]
    sales_star.load(create_df(spark, schemas.SALES, raw_rows))
    feed_df = create_df(
        spark,
        schemas.SALES_FEED,
        [make_order_line("O1", MARCH, line_id=1) | {"customer_id": "a"}],
    )
    with stopped_before(star.FACTS.name):
        sales_star.apply(feed_df)
    sales_star.apply(feed_df)
    assert_same_rows(
        warehouse.read(star.BUYERS.table), [(0, None), (1, "m"), (2, "z"), (3, "a")]
    )
    assert_same_rows(
        sales_star.read().select("order_id", "buyer_key"),
        [("O1", 3), ("O2", 2), ("O3", 0)],
    )
    warehouse.replace(
        star.BUYERS.table, warehouse.read(star.BUYERS.table).filter("buyer_key != 2")
    )
    with pytest.raises(star.ReferentialIntegrityError, match="buyer_key 2 has 0"):
        sales_star.check()


def test_incremental_report_handles_interruption_and_replay(
    spark, warehouse, awkward_data
):
    append_raw(warehouse, RAW_SALES, datasets.RAW_SALES.read(spark, awkward_data))
    first_batch_df, second_batch_df = split_feed(
        datasets.SALES_FEED.read(spark, awkward_data)
    )
    report = IncrementalReport(warehouse, "daily", RAW_SALES)
    report.start()
    report.apply(first_batch_df)
    with stopped_before("daily"):
        report.apply(second_batch_df, "second")
    report = IncrementalReport(reopen_warehouse(warehouse), "daily", RAW_SALES)
    report.start()
    report.apply(second_batch_df, "second")
    report.apply(first_batch_df)
    assert_matches_sql(
        report.read(), load_sql("daily_report_incremental"), awkward_data
    )


def test_recomputes_only_affected_days_and_drops_empty_days(spark, warehouse):
    append_raw(
        warehouse,
        RAW_SALES,
        create_df(
            spark,
            schemas.SALES,
            [make_order_line("moved", JANUARY), make_order_line("kept", MARCH)],
        ),
    )
    report = IncrementalReport(warehouse, "daily", RAW_SALES)
    report.start()
    # Use an impossible total as a sentinel to detect which rows are recomputed.
    warehouse.replace(report.table, report.read().withColumn("total_sales", lit(-1.0)))
    report.apply(
        create_df(
            spark,
            schemas.SALES_FEED,
            [make_order_line("moved", FEBRUARY, quantity=3, line_id=1)],
        )
    )
    assert_same_rows(
        report.read().select("order_date", "total_sales"),
        [(FEBRUARY, 15.0), (MARCH, -1.0)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_single_day_update_skips_raw_table_and_files_for_other_days(spark, warehouse):
    raw_df = spark.range(4000).selectExpr(
        "string(id) AS order_id", "DATE '2024-01-05' + int(id % 200) AS order_date"
    )
    append_raw(warehouse, RAW_SALES, raw_df.withColumn("quantity", lit(1)))
    report = IncrementalReport(warehouse, "daily", RAW_SALES)
    report.start()
    by_file = (
        warehouse.read(report.raw_lines)
        .withColumn("file", input_file_name())
        .groupBy("file")
    )
    skippable_files = [
        file
        for file, min_date in by_file.agg(F.min("order_date")).collect()
        if min_date > JANUARY
    ]
    assert len(skippable_files) > 3
    # Intentionally corrupt the row data in these files, leaving only the Parquet footers readable.
    for file in (
        Path(urlparse(url).path)
        for url in [*skippable_files, *warehouse.read(RAW_SALES).inputFiles()]
    ):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(bytes(footer_offset) + content[footer_offset:])
        file.with_name(f".{file.name}.crc").unlink()
    report.apply(
        create_df(
            spark,
            schemas.SALES_FEED,
            [make_order_line("200", JANUARY, quantity=3, line_id=1)],
        )
    )
    assert (
        report.read().filter(col("order_date") == JANUARY).first().total_sales
        == 5.0 * 22
    )
