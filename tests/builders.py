"""Test data builders. All names, addresses and client numbers are synthetic."""

import datetime as dt
import io
import math
import random
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from decant import schemas
from decant.sources import datasets
from decant.storage import Warehouse
from decant.storage.folders import Folder

NAN, INF = math.nan, math.inf

# Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(table(schema, records), schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Sequence
) -> list:
    """Evaluate an expression over column ``x`` for each of the given values."""
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(v,) for v in values])
        .select(expression)
        .collect()
    ]


def write_datasets(folder: Path, **rows_by_dataset: Sequence[Mapping]) -> str:
    """Write every dataset as Parquet. Datasets that are not specified are written empty."""
    for dataset in datasets.ALL:
        pq.write_table(
            table(dataset.schema, rows_by_dataset.get(dataset.name, [])),
            folder / f"{dataset.name}.parquet",
        )
    return str(folder)


def write_feed_batch(folder: Path, schema: StructType, rows: Sequence[Mapping]) -> str:
    """Write a feed batch to the directory as a new Parquet file."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        table(schema, rows), folder / f"{len(list(folder.iterdir())):04d}.parquet"
    )
    return str(folder)


def write_source_file(
    folder: Path,
    file_id: int,
    content: bytes | str,
    layout: str = "xlsx",
    minute: int = 0,
) -> str:
    """Write a source file whose name encodes its file ID, timestamp and layout."""
    folder.mkdir(parents=True, exist_ok=True)
    path = (
        folder
        / f"{file_id}__20240102T03{minute:02d}00.000000__{layout}__shop [1], 50% & más.dat"
    )
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse directory with an empty catalog to simulate a restart."""
    return Warehouse(warehouse.spark, warehouse.root.path, f"test_{uuid.uuid4().hex}")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before(table_name: str, layer: str = "", after: int = 0) -> Iterator[None]:
    """Inject a failure just before a write to the table is committed, and assert that the block raises it."""
    original_rename = Folder.rename
    rename_targets = []

    def rename_or_fail(self: Folder, target: Folder) -> None:
        if f"{layer}/{table_name}/" in target.path:
            rename_targets.append(target)
            if len(rename_targets) > after:
                raise SimulatedJobFailure(f"stopped before {target.path}")
        original_rename(self, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        yield


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook_from_xml(
    sheet_data: str,
    shared: str = "",
    date_system: int = 1900,
    namespace: str = _SPREADSHEET_NS,
) -> bytes:
    """Build a workbook from raw sheet XML, storing its first tab in ``sheet2.xml``.

    Cell styles: 1 = built-in date, 2 = custom date, 3 = custom number format resembling a date, 4 = elapsed time.
    """

    def build_relationships(**targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(a=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships(
            notes=("worksheet", "worksheets/sheet1.xml"),
            first=("worksheet", "/xl/worksheets/sheet2.xml"),
            s=("styles", "styles.xml"),
            t=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{namespace}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date_system == 1904)}"/>'
            '<sheets><sheet sheetId="2" r:id="first"/><sheet sheetId="1" r:id="notes"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{namespace}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
            '<numFmt numFmtId="165" formatCode="0&quot; days&quot;;[Red]0\\d"/>'
            '<numFmt numFmtId="166" formatCode="[h]"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
            '<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{namespace}">{shared}</sst>',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{namespace}"><sheetData><row><c><v>404</v></c></row></sheetData></worksheet>'
        ),
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{namespace}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(*rows: Sequence) -> bytes:
    """Build a workbook from rows of strings, numbers, booleans, datetimes and None."""

    def build_cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{int(value)}</v></c>'
        if isinstance(value, dt.datetime):
            return f'<c s="1"><v>{(value - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)}</v></c>'
        return f"<c><v>{value}</v></c>"

    return build_workbook_from_xml(
        "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in rows)
    )


_PRODUCT_CODES = [
    *(
        "RM1",
        "RM1",
        "RM1",
        "R-M-1",
        "ED0.5",
        "E-D-.50",
        "LS2.5",
        "AL1",
        "MM-1",
        "M-M--1",
        "MD",
        "rm1",
        " L-S-8 ",
    ),
    *("RM1e1", "R-M-1e-1", "RM 2 ", "RM2\n", "LM1d", "MSNaN", "RM-0", "RM0"),
    *("R-", "-", "--", "R-MM-1-x", "🍵D2", "", None),
]


def generate_edge_case_sales(rng: random.Random, count: int) -> list[dict]:
    choice, randrange = rng.choice, rng.randrange
    return [
        {
            "order_id": choice(
                ["HOT", f"O{randrange(count // 4)}", f"O{randrange(40)}"] * 4
                + ["", " O1", None]
            ),
            "order_date": choice(
                [parse_date("2023-11-20") + dt.timedelta(days=randrange(70))] * 20
                + [
                    parse_date("2022-12-31"),
                    parse_date("1899-12-30"),
                    parse_date("2011-12-30"),
                    parse_date("2024-02-29"),
                    None,
                ]
            ),
            "customer_id": choice(
                ["TILL", f"C{randrange(60)}", f"C{randrange(90)}", "", "é", "😀", None]
            ),
            "product_id": choice(_PRODUCT_CODES),
            "quantity": choice([1, 1, 2, 3, 40, -1, 0, None]),
            "customer_name": choice([None, "Zoë", "Zoe\u0308"]),
            "email": choice(
                [None] * 12
                + [
                    "none",
                    f" Ü{randrange(150)}@Shop.example",
                    f"Ü{randrange(150)}@shop.example",
                ]
            ),
            "country": choice(
                ["Ostland", " OSTLAND ", "Éire", "éire", "\u00a0éire", "", " ", None]
            ),
            "unit_price": choice(
                [2.5, 2.75, 4.0, 400.0, 0.0, -3.25, None, None, NAN] * 30 + [INF]
            ),
            "sales": choice([None, None, 5.0, 5.004, NAN, 2.5]),
        }
        for _ in range(count)
    ]


def generate_edge_case_clients(rng: random.Random, count: int) -> list[dict]:
    choice = rng.choice
    categories = ["Blue", " blue ", "Doré", "DORÉ", "Unknown", "", None]

    def generate_measure(field) -> float | int | None:
        if field.dataType == schemas.LONG:
            return choice([rng.randrange(-1, 15)] * 9 + [None])
        return choice([rng.randrange(400) / 8] * 16 + [0.0, -0.0, None, NAN, INF, -INF])

    return [
        {
            **{
                name: generate_measure(schemas.CLIENTS[name])
                for name in schemas.CLIENT_MEASURES
            },
            **{name: choice(categories) for name in schemas.CLIENT_CATEGORIES},
            "clientnum": choice(
                [2**40, rng.randrange(-5, count), rng.randrange(count // 4)] * 5
                + [None]
            ),
            "attrition_flag": choice(
                ["Existing Customer"] * 6
                + ["Attrited Customer", "existing customer", "", None]
            ),
            "avg_utilization_ratio": choice(
                [
                    0.0,
                    0.05,
                    0.07,
                    0.1,
                    0.2,
                    0.29,
                    0.5,
                    0.1 + 0.2,
                    1.0,
                    1.5,
                    None,
                    NAN,
                    -INF,
                ]
            ),
            "dependent_count": choice([3, None]),
        }
        for _ in range(count)
    ]


def generate_edge_case_sales_feed(rng: random.Random, count: int) -> list[dict]:
    timestamps = [
        time("2025-01-31 23:59:59.999999"),
        time("2025-02-01"),
        time("2025-03-09 02:30"),
        time("2023-12-24 12:00"),
    ]
    lines = [
        {"line_id": line_id, "sent_at": rng.choice(timestamps), **line}
        for line_id, line in enumerate(generate_edge_case_sales(rng, count))
    ]
    return _shuffle_with_duplicates(rng, lines)


def generate_edge_case_client_feed(rng: random.Random, count: int) -> list[dict]:
    start = time("2025-01-31 23:00")
    changes = [
        {
            "change_id": change_id,
            "changed_at": start
            + dt.timedelta(hours=rng.choice([0, 1, rng.randrange(1500)])),
            "is_deleted": rng.random() < 0.15,
            **record,
        }
        for change_id, record in enumerate(
            _shuffle_with_duplicates(rng, generate_edge_case_clients(rng, count))
        )
    ]
    changes.append(
        {"change_id": -1, "changed_at": time("2025-07-01"), "is_deleted": False}
    )
    return _shuffle_with_duplicates(rng, changes)


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with a sample duplicated and one row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def write_edge_case_datasets(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    date_values = {
        "date_serial": [
            44259.75,
            0.0,
            -0.5,
            60.0,
            -81182.0,
            -81182.5,
            132320.9,
            132321.0,
            1e300,
            NAN,
            INF,
            None,
        ],
        "date_text": [
            *("2021-03-04", " 3/4/2021 ", "2011-12-30T23:59:59"),
            *("2021-03-04 24:00:00", "2023-02-30", "45012", ""),
        ],
        "date_time": [
            time("2021-03-04 23:10"),
            time("1677-09-21 23:59"),
            time("2262-04-11 23:59"),
            None,
        ],
    }
    sheet_rows = [
        {"sheet_id": sheet_id, "row_no": row_no, "order_id": rng.choice(["O1", None])}
        | {name: rng.choice(date_values[name]) for name in rng.choices(date_cols, k=2)}
        for sheet_id, date_cols in enumerate(
            [
                *([name] for name in date_values),
                list(date_values),
                ["date_serial", "date_text"],
            ]
        )
        for row_no in range(40)
    ]
    return write_datasets(
        folder,
        coffee_sales_raw=_shuffle_with_duplicates(
            rng, generate_edge_case_sales(rng, 1500)
        ),
        bank_churners_raw=_shuffle_with_duplicates(
            rng, generate_edge_case_clients(rng, 600)
        ),
        coffee_sales_feed=generate_edge_case_sales_feed(rng, 300),
        bank_churners_feed=generate_edge_case_client_feed(rng, 300),
        coffee_sheet_rows=sheet_rows,
    )
