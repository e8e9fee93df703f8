"""Tests for file ingestion and refreshing all layers. All files are synthetic."""

import json
from dataclasses import replace
from unittest.mock import Mock

import pytest

from decant.plans.branches import (
    BANK_PIPELINE,
    BANK_JSON,
    SALES_PIPELINE,
    SALES_WORKBOOKS,
)
from decant.plans.evolving import EvolvingTable
from decant.plans.raw import RAW_CLIENTS
from decant.plans.refresh import NoInputFilesError, full_refresh, refresh
from decant.plans.scans import scan_json
from decant.quality.reconciliation import ReconciliationError, reconcile_layers
from decant.sources.deliveries import read_input_files
from decant.storage.folders import Folder
from tests.builders import (
    parse_date,
    write_source_file,
    reopen_warehouse,
    stopped_before,
    time,
    build_workbook,
)
from tests.compare import assert_same_rows, collect_rows

HEADERS = ["Order ID", "ORDER_DATE", "Quantity", "Size"]
MARCH_4 = parse_date("2021-03-04")

# Each case pairs a workbook with its expected (status, number of rows read, loaded rows).
WORKBOOK_CASES = [
    (
        build_workbook(
            HEADERS,
            ["serial", 44259.9, " 2.0 ", 2.5],
            ["too late", 1e7, "many"],
            [],
            ["Total", None, True],
        ),
        ("loaded", 3, [("serial", MARCH_4, 2, "2.5")]),
    ),
    (
        build_workbook(
            HEADERS,
            ["slip", 44259, 2.5],
            [" text ", "3/4/2021", "N/A"],
            [7, time("2021-03-04 23:00"), 1, None, "x"],
        ),
        ("loaded", 3, [(" text ", MARCH_4, None, None), ("7", MARCH_4, 1, None)]),
    ),
    (
        build_workbook(HEADERS, ["slip", 44259], ["spoils the serials", True]),
        ("loaded", 2, []),
    ),
    (
        build_workbook(["Order Date", "Notes", 5], ["2021-03-04", True, 1]),
        ("loaded", 1, [(None, MARCH_4, None, None)]),
    ),
    (build_workbook(HEADERS), ("loaded", 0, [])),
    (
        build_workbook(HEADERS, ["fine", 44259, 1], ["half", 44259, 2.5]),
        ("bad_value", 2, []),
    ),
    (build_workbook(HEADERS, ["huge", "2021-03-04", 1e19]), ("bad_value", 1, [])),
    (build_workbook(HEADERS, [time("2021-03-04"), "2021-03-04"]), ("bad_value", 1, [])),
    (build_workbook(["orderDate"], ["2021-03-04"]), ("bad_header", 1, [])),
    (build_workbook([*HEADERS, "Size"], ["a", 44259, 2.5]), ("bad_header", 1, [])),
    (build_workbook([*HEADERS, "備考"], ["a", 44259]), ("bad_header", 1, [])),
    (build_workbook(), ("bad_header", 0, [])),
    (b"", ("unreadable", 0, [])),
]

JSON_CASES = [
    (
        (
            "records",
            [
                {
                    "CLIENTNUM": 2**53 + 1,
                    "Credit Limit": " 1e3",
                    "Gender": "NA",
                    "Extra": [1],
                },
                {},
            ],
        ),
        ("loaded", 2, [(2**53 + 1, "NA", 1000.0), (None, None, None)]),
    ),
    (
        ("columns", {"Clientnum": {"b": "3", "a": 2.0}, "gender": {"a": ""}}),
        ("loaded", 2, [(3, None, None), (2, "", None)]),
    ),
    (("lines", {"clientnum": 4}), ("loaded", 1, [(4, None, None)])),
    (("records", [{"clientnum": 1}, {"clientnum": 2.5}]), ("bad_value", 2, [])),
    (("records", [{"gender": 1}]), ("bad_value", 1, [])),
    (("records", [{"credit_limit": True}]), ("bad_value", 1, [])),
    (("records", [{"credit_limit": ""}]), ("bad_value", 1, [])),
    (("records", [{"Extra": 1, "gender": 1}, {"extra": None}]), ("bad_header", 2, [])),
    (("columns", {"?": {}}), ("bad_header", 0, [])),
    (("csv", []), ("unreadable", 0, [])),
]


def assert_loaded(warehouse, source, audit_df, outcomes, columns):
    expected_audit = [
        (file_id, status, rows_read, rows_read - len(rows), len(rows))
        for file_id, (status, rows_read, rows) in enumerate(outcomes)
    ]
    assert_same_rows(
        audit_df.select(
            "file_id", "status", "rows_read", "rows_rejected", "rows_loaded"
        ),
        expected_audit,
    )
    assert warehouse.read(source.raw).schema == source.schema
    assert_same_rows(
        warehouse.read(source.raw).select(*columns),
        [row for *_, rows in outcomes for row in rows],
    )
    rejected_df = warehouse.read(source.rejected).filter(
        "reason IS NOT NULL AND path IS NOT NULL"
    )
    assert_same_rows(
        rejected_df.select("file_id", "status"),
        [entry[:2] for entry in expected_audit if entry[1] != "loaded"],
    )


def test_reads_file_metadata_with_defaults_for_plain_files(spark, tmp_path):
    write_source_file(tmp_path, -7, "{}", "columns", minute=5)
    (tmp_path / "plain.json").write_text("[]")
    (tmp_path / "empty.json").touch()
    (tmp_path / "_SUCCESS").touch()
    files = collect_rows(read_input_files(spark, str(tmp_path), "records").drop("path"))
    assert (-7, time("2024-01-02 03:05"), "columns", b"{}") in files
    assert sorted(file[2:] for file in files) == [
        ("columns", b"{}"),
        ("records", b""),
        ("records", b"[]"),
    ]
    assert len({file[0] for file in files}) == 3


@pytest.fixture
def folders(tmp_path):
    client = {
        "Attrition Flag": "Left",
        "Total Trans Amt": 70,
        "Avg Utilization Ratio": 0.05,
        "Months Inactive 12 Mon": 3,
    }
    headers = ["Order ID", "Order Date", "Product ID", "Quantity"]
    sales_workbook = build_workbook(
        headers, ["O1", 44259, "ED1", 2], [None, 44259, "RM1", 5]
    )
    return write_source_file(
        tmp_path / "json", 1, json.dumps([client]), "records"
    ), write_source_file(tmp_path / "xlsx", 1, sales_workbook)


TOTALS = [
    ("raw.bank_churners_raw", 1, 70.0),
    ("curated.bank_customers", 1, 1.0),
    ("business.customer_churn_risk", 1, 1.0),
    ("raw.coffee_sales_raw", 2, 7.0),
    ("curated.coffee_sales", 1, 6.0),
    ("business.daily_sales_report", 1, 6.0),
]


def test_refresh_stops_on_failure_and_is_idempotent_on_retry(warehouse, folders):
    assert_same_rows(full_refresh(warehouse, *folders), TOTALS)
    curated_path = warehouse.path_of(BANK_PIPELINE.curated)

    with stopped_before(SALES_WORKBOOKS.raw.name, after=1):
        full_refresh(warehouse, *folders)
    assert warehouse.read(SALES_WORKBOOKS.raw).isEmpty()
    assert warehouse.path_of(BANK_PIPELINE.curated) == curated_path
    with stopped_before(SALES_PIPELINE.curated.name):
        refresh(warehouse, {SALES_PIPELINE: folders[1]})
    assert_same_rows(
        warehouse.read(SALES_PIPELINE.view), [(MARCH_4, "Espresso", 6.0, 1, 3.0)]
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    assert_same_rows(full_refresh(reopened_warehouse, *folders), TOTALS)
    assert_same_rows(
        reopened_warehouse.read(SALES_WORKBOOKS.audit).select("rows_loaded"), [(2,)]
    )


def test_missing_folder_preserves_tables_and_reconciliation_detects_mismatch(
    warehouse, folders, tmp_path
):
    refresh(warehouse, {SALES_PIPELINE: folders[1]})
    with pytest.raises(FileNotFoundError):
        refresh(warehouse, {SALES_PIPELINE: str(tmp_path / "mistyped")})
    assert_same_rows(reconcile_layers(warehouse), [("2021-03", 2, 1, 1, 1, 6.0, 6.0)])

    warehouse.append(SALES_PIPELINE.curated, warehouse.read(SALES_PIPELINE.curated))
    with pytest.raises(ReconciliationError, match="2021-03") as exc_info:
        reconcile_layers(warehouse)
    assert exc_info.value.figures.first().curated_lines == 2


def test_loads_subfolders_and_reports_skipped_hidden_paths(warehouse, tmp_path):
    relative_paths = [
        "a.json",
        "2024/01/b.json",
        "day=2/c.json",
        "_d.json",
        "2024/.e.json",
        "_work/f.json",
        "2024/02/empty.json",
    ]
    for client_id, relative_path in enumerate(relative_paths):
        path = tmp_path / "in" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "" if "empty" in relative_path else json.dumps([{"clientnum": client_id}])
        )
    refresh(warehouse, {BANK_PIPELINE: str(tmp_path / "in")})
    assert_same_rows(
        warehouse.read(BANK_PIPELINE.view).select("clientnum"), [(0,), (1,), (2,)]
    )
    assert warehouse.read(BANK_JSON.audit).count() == 4
    skipped_df = warehouse.read(BANK_JSON.skipped).selectExpr(
        "substring_index(path, '/in/', -1)"
    )
    assert_same_rows(skipped_df, [("_d.json",), ("2024/.e.json",), ("_work",)])

    (tmp_path / "none" / "2024").mkdir(parents=True)
    (tmp_path / "none" / "_SUCCESS").touch()
    with pytest.raises(NoInputFilesError):
        refresh(warehouse, {BANK_PIPELINE: str(tmp_path / "none")})
    assert (
        warehouse.read(BANK_JSON.raw).count()
        == warehouse.read(BANK_PIPELINE.view).count()
        == 3
    )
    refresh(warehouse, {BANK_PIPELINE: str(tmp_path / "none")}, allow_empty=True)
    assert warehouse.read(BANK_PIPELINE.view).isEmpty()


INTEGER_PARSING_CASES = {
    "2.00000000000000001": None,
    "1e-400": None,
    "4503599627370497.5": None,
    "9223372036854775808.0": None,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807.0": 2**63 - 1,
    "-92233720368547758.08e2": -(2**63),
    "1200e-2": 12,
    "0e99999999999": 0,
}


def test_schema_evolution_preserves_column_order_for_out_of_order_files(
    warehouse, tmp_path
):
    table = EvolvingTable(warehouse, SALES_WORKBOOKS)
    table.refresh(
        write_source_file(
            tmp_path / "in",
            1,
            build_workbook(["Zed", "Empty", "Alpha"], [1, None, "a"]),
            minute=9,
        )
    )
    write_source_file(tmp_path / "in", 2, build_workbook(["Alpha", "alpha"]))
    df = table.refresh(
        write_source_file(
            tmp_path / "in", 3, build_workbook(["New", "Zed"], [True, "many"])
        )
    )
    assert df.columns == ["zed", "empty", "alpha", "new"]
    assert_same_rows(df, [("1", None, "a", None), ("many", None, None, "true")])
    assert_same_rows(warehouse.read(table.rejected).select("file_id"), [(2,)])


def test_inspects_flat_folder_with_single_listing(spark, tmp_path):
    write_source_file(tmp_path / "in", 1, b"")
    folder = Folder(
        spark, write_source_file(tmp_path / "in", 2, build_workbook(HEADERS))
    )
    folder._files = filesystem_spy = Mock(wraps=folder._files)
    inspection = folder.inspect(7)
    assert inspection.has_files and len(inspection.empty) == 1
    glob_calls = [
        call
        for call in filesystem_spy.globStatus.call_args_list
        if "*" in call.args[0].toString()
    ]
    assert len(glob_calls) + filesystem_spy.listStatus.call_count == 1
