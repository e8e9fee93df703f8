"""End-to-end CLI tests, from input files to reports. All files are synthetic."""

import uuid

import pytest

from decant import schemas
from decant.catalogue import get_named_queries
from decant.cli import main
from tests.builders import (
    write_feed_batch,
    parse_date,
    write_source_file,
    time,
    build_workbook,
)
from tests.compare import assert_same_rows


def test_lists_every_named_query_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_named_queries())


def test_refresh_requires_input_folder(tmp_path):
    with pytest.raises(SystemExit):
        main(["refresh", "--warehouse", str(tmp_path)])


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def run(spark, tmp_path, location):
    def run_command(*args: str):
        """Run a command with unique schema names to simulate the fresh catalog of a separate session."""
        output_path = str(tmp_path / uuid.uuid4().hex)
        warehouse_args = (
            []
            if args[0] == "query"
            else ["--warehouse", location, "--prefix", f"cli_{uuid.uuid4().hex}"]
        )
        main([*args, *warehouse_args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_backfill_with_alternate_formats_then_withdraw_files(run, tmp_path):
    rows = ["O1", "2024/03/04", "R-M-1"], ["O2", time("2024-03-05 10:00"), "RM1"]
    folder = write_source_file(
        tmp_path / "in",
        7,
        build_workbook(["Order ID", "Order Date", "Product ID"], *rows),
    )
    assert run("refresh", "--workbooks", folder).first().row_count == 1
    changes_df = run(
        "backfill",
        "--workbooks",
        folder,
        "--date-formats",
        "year-first",
        "--code-layout",
        "delimited",
    )
    assert_same_rows(
        changes_df.select("row_no", "change_kind", "roast_type"),
        [(2, "added", "Medium")],
    )
    assert_same_rows(run("withdraw", "sales", "--file-ids", "7", "8"), [(7, 2), (8, 0)])
    assert run("view", "daily_sales_report").isEmpty()


def test_end_to_end_from_files_to_views_reports_and_merges(run, location, tmp_path):
    sales_workbook = build_workbook(
        ["Order ID", "Order Date", "Product ID", "Quantity"], ["O1", 44259, "R-M-1", 2]
    )
    (tmp_path / "sales.xlsx").write_bytes(sales_workbook)
    assert run("refresh", "--workbooks", str(tmp_path / "sales.xlsx")).count() == 3
    assert_same_rows(
        run("view", "daily_sales_report"),
        [(parse_date("2021-03-04"), "Regular", 10.0, 1, 5.0)],
    )
    assert run("rebuild").count() == 3
    assert run("reconcile").first().reported_sales == 10.0
    assert run("query", "product_mix", "--data", location).first().medium_sales == 10.0

    correction = {
        "order_id": "O1",
        "order_date": parse_date("2021-03-04"),
        "quantity": 3,
    }
    feed_path = write_feed_batch(
        tmp_path / "feed",
        schemas.SALES_FEED,
        [{"line_id": 1, "sent_at": time("2025-01-01"), **correction}],
    )
    assert_same_rows(
        run("merge", "orders", "--feed", feed_path).select("sales"), [(15.0,)]
    )
    assert run("reconcile").first().reported_sales == 15.0
    assert_same_rows(run("compact"), [("curated", "coffee_sales")])
    assert run("stream", "load-monitor", "--folder", feed_path).first().late_lines == 1
    assert run("refresh", "--workbooks", str(tmp_path / "sales.xlsx")).count() == 3
    assert_same_rows(
        run("view", "daily_sales_report"),
        [(parse_date("2021-03-04"), "Unknown", 15.0, 1, 5.0)],
    )
    assert "coffee_sales" in {row.table_name for row in run("superseded").collect()}
