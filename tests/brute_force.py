"""Pure-Python reference implementation of the file ingestion rules, processing one whole file at a time."""

import contextlib
import datetime as dt
import io
import json
import math
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from decant import schemas

# Strings treated as null in a worksheet.
NA_STRINGS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)

_FIRST = dt.date(1677, 9, 22)
_LAST = dt.date(2262, 4, 11)
_DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


@dataclass
class ParsedFile:
    """A parsed source file. ``records`` maps each record key to its non-null ``(header, col_no, value)`` cells."""

    source: str
    file_id: int
    received_at: dt.datetime
    identity: tuple
    readable: bool = True
    headers: list[str] = field(default_factory=list)
    header_row: list[tuple] = field(default_factory=list)
    records: dict[str, list[tuple]] = field(default_factory=dict)

    @property
    def schema(self):
        return schemas.SALES if self.source == "sales" else schemas.CLIENTS

    @property
    def names(self) -> list[str]:
        return [to_snake_case(header) for header in self.headers]

    def load(
        self, slash_formats: tuple[str, ...] = ("%m/%d/%Y",)
    ) -> tuple[str, dict[str, tuple]]:
        """Return the load status and raw rows by record key, parsing slash-separated dates with ``slash_formats``."""
        if not self.readable:
            return "unreadable", {}
        missing_date_column = self.source == "sales" and "order_date" not in self.names
        if (
            missing_date_column
            or "" in self.names
            or len(set(self.names)) < len(self.names)
        ):
            return "bad_header", {}
        rows = {
            key: {to_snake_case(h): v for h, _, v in cells if h is not None}
            for key, cells in self.records.items()
        }
        if self.source == "sales":
            use_serial_dates = all(
                isinstance(row["order_date"], Decimal)
                for row in rows.values()
                if "order_date" in row
            )
            dates = {
                key: _parse_date(row.get("order_date"), use_serial_dates, slash_formats)
                for key, row in rows.items()
            }
            rows = {
                key: row | {"order_date": dates[key]}
                for key, row in rows.items()
                if dates[key]
            }
        try:
            typed_rows = {
                key: tuple(self._fit(row.get(f.name), f) for f in self.schema)
                for key, row in rows.items()
            }
        except ValueError:
            return "bad_value", {}
        return "loaded", typed_rows

    def misfits(self) -> Iterator[tuple]:
        """Yield the record key, header, column type and value kind for each value that fails type conversion."""
        for key, cells in self.records.items():
            for header, _, value in cells:
                if header is not None and to_snake_case(header) in self.schema.names:
                    column = self.schema[to_snake_case(header)]
                    try:
                        self._fit(value, column)
                    except ValueError:
                        yield key, header, column.dataType.simpleString(), kind(value)

    def _fit(self, value, column):
        if value is None or column.dataType == schemas.DATE:
            return value
        if column.dataType == schemas.STRING:
            if isinstance(value, str):
                return value
            if isinstance(value, Decimal) and self.source == "sales":
                return repr(float(value)).removesuffix(".0")
        elif isinstance(value, Decimal) or _DECIMAL_PATTERN.fullmatch(str(value)):
            number = Decimal(value)
            if column.dataType == schemas.DOUBLE:
                return float(number)
            if is_bigint(number):
                return int(number)
        raise ValueError(value)


def to_snake_case(header: str) -> str:
    return "_".join(re.findall("[A-Za-z0-9]+", header)).lower()


def is_bigint(value) -> bool:
    return (
        isinstance(value, Decimal) and -(2**63) <= value < 2**63 and value == int(value)
    )


def kind(value) -> str:
    return {str: "text", Decimal: "number", bool: "boolean", dt.datetime: "date"}.get(
        type(value), "nested"
    )


def text_value(value) -> str | None:
    return (
        value
        if isinstance(value, str)
        else str(value).lower() if isinstance(value, bool) else None
    )


def number_value(value) -> float | None:
    return float(value) if isinstance(value, Decimal) else None


def time_value(value) -> dt.datetime | None:
    return value if isinstance(value, dt.datetime) else None


def _parse_date(
    value, use_serial_dates: bool, slash_formats: tuple[str, ...]
) -> dt.date | None:
    parsed = None
    if isinstance(value, dt.datetime):
        parsed = value.date()
    elif isinstance(value, Decimal) and use_serial_dates and abs(value) < 200_000:
        parsed = dt.date(1899, 12, 30) + dt.timedelta(days=math.floor(value))
    elif isinstance(value, str):
        text = value.strip(" ")
        try:
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", text, re.A
            ):
                parsed = dt.datetime.fromisoformat(text).date()
            elif re.fullmatch(r"\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?", text, re.A):
                for date_format in slash_formats:
                    with contextlib.suppress(ValueError):
                        parsed = (
                            parsed or dt.datetime.strptime(text, date_format).date()
                        )
        except ValueError:
            return None
    return parsed if parsed and _FIRST <= parsed <= _LAST else None


def parse_json_file(
    file_id: int,
    layout: str | None,
    content: str,
    received_at: dt.datetime | None = None,
) -> ParsedFile:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse(text: str):
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )

    file = ParsedFile("bank", file_id, received_at, (layout, content))
    lines = filter(str.strip, content.split("\n"))
    try:
        document = list(map(parse, lines)) if layout == "lines" else parse(content)
    except ValueError:
        document = None
    expected_type = {"records": list, "lines": list, "columns": dict}.get(layout, ())
    entries = document.values() if isinstance(document, dict) else document
    file.readable = isinstance(document, expected_type) and all(
        isinstance(entry, dict) for entry in entries
    )
    if not file.readable:
        return file
    if layout == "columns":
        file.headers = list(document)
        records = {
            label: {h: column.get(label) for h, column in document.items()}
            for entry in entries
            for label in entry
        }
    else:
        file.headers = list({header: None for record in document for header in record})
        records = {str(position): record for position, record in enumerate(document)}
    file.records = {
        key: [(h, None, v) for h, v in record.items() if v is not None]
        for key, record in records.items()
    }
    return file


def parse_workbook_file(
    file_id: int, content: bytes, received_at: dt.datetime
) -> ParsedFile:
    """Parse a workbook that has the same layout as those in the sample data."""
    file = ParsedFile(
        "sales",
        file_id,
        received_at,
        (content,),
        readable=zipfile.is_zipfile(io.BytesIO(content)),
    )
    if not file.readable:
        return file
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(path: str, name: str) -> list:
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(name)
            if path in archive.namelist()
            else []
        )

    def get_text(node, name: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(name)
            for child in element.childNodes
        )

    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_file = targets[
        read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].split("/")[-1]
    uses_1904_dates = (
        read_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = dt.datetime(1904, 1, 1) if uses_1904_dates else dt.datetime(1899, 12, 30)
    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]

    headers = {}
    for cell in read_elements(f"xl/worksheets/{sheet_file}", "c"):
        col_letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        col_no = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(col_letters))
        )
        raw_value = get_text(cell, "v")
        match cell.getAttribute("t"):
            case "s":
                value = shared_strings[int(raw_value)]
            case "inlineStr":
                value = get_text(cell, "t")
            case "b":
                value = raw_value == "1"
            case "e":
                value = ""
            case "" if raw_value and format_ids[int(cell.getAttribute("s") or 0)] in (
                "14",
                "22",
                "164",
            ):
                value = epoch + dt.timedelta(seconds=round(Decimal(raw_value) * 86400))
            case "" if raw_value:
                value = Decimal(raw_value)
            case _:
                value = raw_value
        if value in NA_STRINGS:
            continue
        if row_no == "1" and isinstance(value, str):
            headers[col_no] = value
        cells = (
            file.header_row if row_no == "1" else file.records.setdefault(row_no, [])
        )
        cells.append((headers.get(col_no), col_no, value))
    file.headers = list(headers.values())
    return file


def read_archived_files(data_dir: str) -> list[ParsedFile]:
    documents = pq.read_table(f"{data_dir}/bank_json_files.parquet").to_pylist()
    workbooks = pq.read_table(f"{data_dir}/coffee_workbooks.parquet").to_pylist()
    return [
        parse_json_file(f["file_id"], f["layout"], f["content"], f["received_at"])
        for f in documents
    ] + [
        parse_workbook_file(f["file_id"], f["content"], f["received_at"])
        for f in workbooks
    ]


def extract_json_fields(files: list[ParsedFile]) -> list[tuple]:
    return [
        (file.file_id, key, header, kind(value), number_value(value), text_value(value))
        for file in files
        for key, cells in file.records.items()
        for header, _, value in cells
    ]


def extract_workbook_cells(files: list[ParsedFile]) -> list[tuple]:
    return [
        (
            file.file_id,
            int(row_no),
            col_no,
            kind(value),
            text_value(value),
            number_value(value),
            time_value(value),
        )
        for file in files
        for row_no, cells in {"1": file.header_row, **file.records}.items()
        for _, col_no, value in cells
    ]


def get_header_mappings(files: list[ParsedFile]) -> set[tuple]:
    return {
        (
            file.source,
            file.file_id,
            header,
            name,
            "empty" if not name else "collision" if name_counts[name] > 1 else None,
        )
        for file, name_counts in ((file, Counter(file.names)) for file in files)
        for header, name in zip(file.headers, file.names)
    }


def audit(files: list[ParsedFile]) -> list[tuple]:
    return [
        (
            file.source,
            file.file_id,
            status,
            len(file.records),
            len(file.records) - len(rows),
            len(rows),
        )
        for file, (status, rows) in ((file, file.load()) for file in files)
    ]
