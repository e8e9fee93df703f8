"""Test that streams interrupted mid-batch resume without data loss or duplicates."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from decant import schemas
from decant.changes.merging import merge_feed
from decant.plans.branches import BANK_PIPELINE, SALES_PIPELINE
from decant.plans.refresh import refresh
from decant.sqlfiles import load_sql
from decant.streaming import files, risk, sales
from decant.streaming.runner import TriggerConfig
from tests.builders import (
    write_feed_batch,
    parse_date,
    write_source_file,
    create_df,
    reopen_warehouse,
    session_settings,
    stopped_before,
    time,
    build_workbook,
)
from tests.compare import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Each entry is (job, input feed, reference SQL name, last table written in a micro-batch).
FEED_JOBS = [
    (
        sales.stream_curated_sales,
        "coffee_sales_feed",
        "curated_sales_log",
        sales.SALES_LOG_QUARANTINE,
    ),
    (
        sales.stream_daily_report,
        "coffee_sales_feed",
        "live_daily_sales",
        sales.LIVE_REPORT,
    ),
    (
        sales.stream_load_monitor,
        "coffee_sales_feed",
        "hourly_feed_audit",
        sales.FEED_AUDIT,
    ),
    (
        risk.stream_current_risk,
        "bank_churners_feed",
        "current_churn_risk",
        risk.CURRENT_RISK,
    ),
    (
        risk.stream_high_risk_alerts,
        "bank_churners_feed",
        "high_risk_alerts",
        risk.HIGH_RISK_ALERTS,
    ),
]


@pytest.mark.parametrize(
    ("job", "feed", "statement", "last_table"),
    FEED_JOBS,
    ids=[job[2] for job in FEED_JOBS],
)
def test_feed_job_resumes_after_failure(
    spark, warehouse, tmp_path, awkward_data, job, feed, statement, last_table
):
    schema = schemas.SALES_FEED if feed == "coffee_sales_feed" else schemas.CLIENT_FEED
    rows = pq.read_table(f"{awkward_data}/{feed}.parquet").to_pylist()
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        input_dir = write_feed_batch(tmp_path / "feed", schema, rows[0::3])
        job(warehouse, input_dir, ONE_FILE_PER_BATCH)
        for batch in (rows[1::3], [], rows[2::3]):
            write_feed_batch(tmp_path / "feed", schema, batch)
        os.utime(tmp_path / "feed" / "0003.parquet", (1e9, 1e9))
        with stopped_before(last_table.name, last_table.layer):
            job(warehouse, input_dir, ONE_FILE_PER_BATCH)
        assert_matches_sql(
            job(reopen_warehouse(warehouse), input_dir, ONE_FILE_PER_BATCH),
            load_sql(statement),
            awkward_data,
        )


@pytest.mark.parametrize(
    "job",
    [*(job[0] for job in FEED_JOBS), files.stream_workbooks, files.stream_bank_json],
)
def test_empty_input_directory_produces_no_rows(warehouse, tmp_path, job):
    (tmp_path / "in").mkdir()
    assert job(warehouse, str(tmp_path / "in")).isEmpty()


def test_line_with_missing_key_is_quarantined_once(warehouse, tmp_path):
    for _ in range(2):
        line = {"line_id": 1, "sent_at": time("2025-01-01"), "order_id": "O1"}
        input_dir = write_feed_batch(tmp_path / "feed", schemas.SALES_FEED, [line])
    assert sales.stream_curated_sales(
        warehouse, input_dir, ONE_FILE_PER_BATCH
    ).isEmpty()
    assert_same_rows(
        warehouse.read(sales.SALES_LOG_QUARANTINE).select("line_id", "reason"),
        [(1, "no_order_date")],
    )


def test_late_arriving_change_retracts_alert_in_later_month(warehouse, tmp_path):
    high_risk = {
        "is_deleted": False,
        "clientnum": 1,
        "avg_utilization_ratio": 0.0,
        "months_inactive_12_mon": 5,
    }
    for change_id, changed_at in enumerate(["2025-03-01", "2025-01-01"]):
        change = {"change_id": change_id, "changed_at": time(changed_at), **high_risk}
        input_dir = write_feed_batch(tmp_path / "feed", schemas.CLIENT_FEED, [change])
        alerts_df = risk.stream_high_risk_alerts(warehouse, input_dir)
        assert_same_rows(
            alerts_df.select("change_id", "previous_level"), [(change_id, "Absent")]
        )


def test_workbooks_are_curated_incrementally(warehouse, tmp_path):
    valid_workbook = build_workbook(
        ["Order ID", "Order Date", "Product ID", "Quantity"],
        [None, 44259],
        [],
        ["O1", 44259, "ED1", 2],
    )
    input_dir = write_source_file(tmp_path / "in", 1, valid_workbook)
    write_source_file(tmp_path / "in", 2, b"")
    with stopped_before(SALES_PIPELINE.curated.name, "curated", after=1):
        files.stream_workbooks(warehouse, input_dir)
    write_source_file(tmp_path / "in", 3, valid_workbook)
    write_source_file(tmp_path / "in", 4, build_workbook(["No date"]))
    warehouse = reopen_warehouse(warehouse)
    expected_line = (
        4,
        "O1",
        parse_date("2021-03-04"),
        None,
        "Espresso",
        "Dark",
        1.0,
        3.0,
        6.0,
    )
    assert_same_rows(
        files.stream_workbooks(warehouse, input_dir),
        [(1, *expected_line), (3, *expected_line)],
    )
    assert warehouse.read(SALES_PIPELINE.source.raw).count() == 4
    rejected_df = warehouse.read(SALES_PIPELINE.source.rejected).select(
        "file_id", "status"
    )
    assert_same_rows(rejected_df, [(2, "unreadable"), (4, "bad_header")])


def test_client_files_are_scored_incrementally(warehouse, tmp_path):
    write_source_file(
        tmp_path / "in",
        1,
        '{"Clientnum": {"row 7": 5}, "Avg Utilization Ratio": {"row 7": 0.15}}',
        "columns",
    )
    input_dir = write_source_file(tmp_path / "in", 2, '{"clientnum": 6}', "lines")
    columns = ["file_id", "record_key", "clientnum", "churn_risk_level"]
    scored_df = files.stream_bank_json(warehouse, input_dir, ONE_FILE_PER_BATCH).select(
        columns
    )
    assert_same_rows(
        scored_df, [(1, "row 7", 5, "Medium Risk"), (2, "0", 6, "Low Risk")]
    )


def records(*client_ids: int) -> str:
    return json.dumps([{"clientnum": client_id} for client_id in client_ids])


def test_view_has_no_duplicates_when_mixing_streaming_and_batch_refresh(
    warehouse, tmp_path
):
    input_dir = write_source_file(tmp_path / "in", 1, records(1), "records")
    files.stream_bank_json(warehouse, input_dir)
    write_source_file(tmp_path / "in", 2, records(2), "records")
    refresh(warehouse, {BANK_PIPELINE: input_dir})
    write_source_file(tmp_path / "in" / "2024" / "03", 3, records(3), "records")
    files.stream_bank_json(warehouse, input_dir)
    assert_same_rows(
        reopen_warehouse(warehouse).read(BANK_PIPELINE.view).select("clientnum"),
        [(1,), (2,), (3,)],
    )

    deletion = {
        "change_id": 1,
        "changed_at": time("2025-01-09"),
        "is_deleted": True,
        "clientnum": 1,
    }
    merge_feed(
        warehouse,
        BANK_PIPELINE,
        create_df(warehouse.spark, schemas.CLIENT_FEED, [deletion]),
    )
    warehouse.compact(BANK_PIPELINE.curated)
    write_source_file(tmp_path / "in", 4, records(1, 4), "records")
    assert_same_rows(
        files.stream_bank_json(warehouse, input_dir).select("clientnum"),
        [(2,), (3,), (4,)],
    )


def test_in_order_alerts_do_not_read_journal_or_leak_checkpoints(
    spark, warehouse, tmp_path, monkeypatch
):
    for index, ratio in enumerate([0.5, 0.0, 0.0]):
        record = {
            "clientnum": 1,
            "avg_utilization_ratio": ratio,
            "months_inactive_12_mon": 5,
            "is_deleted": False,
        }
        change = {
            "change_id": index,
            "changed_at": time(f"2025-01-0{index + 1}"),
            **record,
        }
        input_dir = write_feed_batch(tmp_path / "feed", schemas.CLIENT_FEED, [change])
        os.utime(tmp_path / "feed" / f"{index:04d}.parquet", (1e9 + index, 1e9 + index))
    original_read, tables_read = warehouse.read, []
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: tables_read.append(table) or original_read(table),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    alerts_df = risk.stream_high_risk_alerts(warehouse, input_dir, ONE_FILE_PER_BATCH)
    assert_same_rows(alerts_df.select("change_id", "previous_level"), [(1, "Low Risk")])
    assert (
        risk.RISK_JOURNAL not in tables_read
        and set(checkpoint_dir.glob("*/rdd-*")) == checkpoints_before
    )
