"""Tests for decoding hand-built workbooks, some of which are intentionally corrupt."""

from decant import schemas
from decant.operators.columns import conform_to_schema, normalize_date
from decant.plans import scans
from decant.plans.branches import SALES_WORKBOOKS
from decant.plans.business import daily_sales_report
from decant.plans.curated import curate_sales
from decant.sources import read_xlsx
from decant.sources.workbooks import decode_workbooks
from decant.sources.xlsx import Workbook
from tests.builders import (
    parse_date,
    write_source_file,
    create_df,
    time,
    build_workbook,
    build_workbook_from_xml,
)
from tests.compare import assert_same_rows, collect_rows


def values(cells_xml: str, **options) -> list[str]:
    """Build a single-row sheet from cell XML and return its decoded values."""
    rows = Workbook(
        build_workbook_from_xml(f"<row>{cells_xml}</row>", **options)
    ).rows()
    return [value for _, row in rows for value in row.values()]


def create_archive_df(spark, *contents: bytes):
    rows = [(file_id, None, content) for file_id, content in enumerate(contents)]
    return create_df(
        spark, "file_id bigint, received_at timestamp_ntz, content binary", rows
    )


def test_decodes_shared_inline_and_formula_strings():
    shared_xml = "<si><t> plain </t></si><si><r><t>sty</t></r><r><rPr/><t>led</t></r><rPh><t>hint</t></rPh></si>"
    cells_xml = (
        '<c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t>a &amp; </t></r><r><t>b</t></r></is></c>'
        '<c t="str"><f>A1</f><v>result</v></c><c t="str"><v>a_x000D_b_x005F_x000D_</v></c><c t="str"><v> NA</v></c>'
    )
    expected = ["styled", " plain ", "a & b", "result", "a\rb_x000D_", " NA"]
    assert values(cells_xml, shared=shared_xml) == [f"'{text}" for text in expected]


def test_skips_missing_values():
    cells_xml = '<c/><c s="1"/><c><f>1+1</f></c><c t="e"><v>#DIV/0!</v></c><c t="str"><v>n/a</v></c><c t="s"><v>0</v></c>'
    assert values(cells_xml, shared="<si><t/></si>") == []


def test_normalizes_numbers_and_booleans():
    raw_numbers = [
        "1",
        "1.0",
        "2.5000000000000001",
        "1E+3",
        "1e-7",
        "-0.0",
        "9007199254740993",
    ]
    expected = ["1", "1", "2.5", "1000", "0.0000001", "0", "9007199254740993"]
    assert (
        values("".join(f"<c><v>{number}</v></c>" for number in raw_numbers)) == expected
    )
    assert values('<c t="b"><v>1</v></c><c t="b"><v>0</v></c>') == ["true", "false"]


def test_decodes_dates_by_cell_style_in_1900_and_1904_systems():
    cells_xml = '<c s="1"><v>44259.999999</v></c><c s="2"><v>0.5</v></c><c s="3"><v>7</v></c><c s="4"><v>1e9</v></c>'
    assert values(cells_xml) == [
        "@2021-03-05 00:00:00",
        "@1899-12-30 12:00:00",
        "7",
        "@",
    ]
    assert values('<c s="1"><v>1</v></c><c><v>1</v></c>', date_system=1904) == [
        "@1904-01-02 00:00:00",
        "1",
    ]
    assert values('<c t="d"><v>2021-03-04T10:00:00.6Z</v></c>') == [
        "@2021-03-04 10:00:01"
    ]


def test_resolves_sparse_and_implicit_cell_positions():
    sheet_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>3</v></c></row>'
    rows = list(
        Workbook(
            build_workbook_from_xml(
                sheet_xml, namespace="http://purl.oclc.org/ooxml/spreadsheetml/main"
            )
        ).rows()
    )
    assert rows == [(3, {28: "1", 29: "2"}), (5, {1: "3"})]


def test_large_sheet_is_decoded_in_bounded_blocks(spark):
    decoded_df = decode_workbooks(
        create_archive_df(spark, build_workbook(["n"], *([n] for n in range(25)))),
        block_rows=10,
    )
    assert collect_rows(decoded_df.selectExpr("headers[1]", "size(records)")) == [
        ("n", 10),
        ("n", 10),
        ("n", 5),
    ]


def test_scan_reports_unreadable_files_and_continues(warehouse, tmp_path):
    input_dir = tmp_path / "in"
    valid_xlsx = build_workbook(["Day", 7], [time("2021-03-04 10:00"), None, True])
    unclosed_row_xlsx = build_workbook_from_xml(
        "<row><c><v>1</v></c></row>" * 5000 + "<row>"
    )
    for file_id, content in enumerate(
        [valid_xlsx, valid_xlsx[:-30], b"", b"not a workbook", unclosed_row_xlsx]
    ):
        write_source_file(input_dir, file_id, content)
    expected = [
        (0, 1, 1, "text", "Day", None, None),
        (0, 1, 2, "number", None, 7.0, None),
        (0, 2, 1, "date", None, None, time("2021-03-04 10:00")),
        (0, 2, 3, "boolean", "true", None, None),
    ]
    assert_same_rows(scans.scan_workbooks(warehouse, str(input_dir)), expected)
    assert_same_rows(
        warehouse.read(scans.UNREADABLE_WORKBOOKS).select("file_id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_duplicate_header_reports_collision_and_combines_values(spark):
    archive_df = create_archive_df(
        spark, build_workbook(["Qty", "Qty", 5, "Note"], [1, 2.0, "stray"], [None, 3])
    )
    expected_headers = [("Qty", "qty", "collision"), ("Note", "note", None)]
    assert_same_rows(
        scans.header_names(SALES_WORKBOOKS, archive_df).drop("file_id"),
        expected_headers,
    )
    assert_same_rows(
        scans.column_types(SALES_WORKBOOKS, archive_df), [(0, "Qty", "bigint", 3)]
    )


def test_read_xlsx_infers_types_across_all_files(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(
            ["Order Date", "Qty", "Size"], [time("2021-03-04 10:00"), 1, 2.5]
        )
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook(["SIZE", "QTY"], ["large", 2.0], [], [time("2021-03-04"), "N/A"])
    )
    df = read_xlsx(spark, str(tmp_path))
    assert df.dtypes == [
        ("order_date", "timestamp_ntz"),
        ("qty", "bigint"),
        ("size", "string"),
    ]
    expected = [
        (time("2021-03-04 10:00"), 1, "2.5"),
        (None, 2, "large"),
        (None, None, "2021-03-04 00:00:00"),
    ]
    assert_same_rows(df, expected)


def test_builds_daily_sales_report_from_workbook_without_persisted_tables(
    spark, tmp_path
):
    headers = ["Order ID", "Order Date", "Product ID", "Quantity", "Note"]
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(
            headers, ["O1", 44259, "ED1", 2, "thanks"], ["O2", 1e7, "ED1", 1]
        )
    )
    raw_df = conform_to_schema(
        normalize_date(read_xlsx(spark, str(tmp_path)), "order_date"),
        schemas.SALES,
        extra="drop",
    )
    assert_same_rows(
        daily_sales_report(curate_sales(raw_df)),
        [(parse_date("2021-03-04"), "Espresso", 6.0, 1, 3.0)],
    )
