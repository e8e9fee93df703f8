"""The two independent pipelines, from source files to the business layer::

workbooks  -> raw.coffee_sales_raw  -> curated.coffee_sales   -> business.daily_sales_report
JSON files -> raw.bank_churners_raw -> curated.bank_customers -> business.customer_churn_risk
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from decant import schemas
from decant.changes.feeds import CLIENT_CHANGES, ORDER_CHANGES, Feed
from decant.functions.dates import DEFAULT_FORMATS, DateFormat
from decant.functions.products import CodeLayout
from decant.plans.business import CUSTOMER_CHURN_RISK, DAILY_SALES_REPORT
from decant.plans.curated import curate_clients, curate_traced_sales
from decant.plans.raw import RAW_CLIENTS, RAW_SALES
from decant.sources.blocks import FileFormat
from decant.sources.json_files import JSON
from decant.sources.workbooks import XLSX
from decant.storage import Table, View


@dataclass(frozen=True)
class Source:
    """A file source and the raw table it is ingested into.

    Rows without a valid ``date_column`` are dropped. Date strings are parsed by trying each of ``date_formats``.
    """

    name: str
    file_format: FileFormat
    schema: StructType
    raw: Table
    date_column: str | None = None
    date_formats: tuple[DateFormat, ...] = DEFAULT_FORMATS

    @property
    def audit(self) -> Table:
        """The audit table recording what each file contributed to the raw table."""
        return Table("raw", f"{self.raw.name}_audit")

    @property
    def rejected(self) -> Table:
        """The table of rejected files and their rejection reasons."""
        return Table("raw", f"{self.raw.name}_rejected")

    @property
    def ledger(self) -> Table:
        """The table tracking each file's incremental ingestion status, including redelivered files."""
        return Table("raw", f"{self.raw.name}_ledger")

    @property
    def skipped(self) -> Table:
        """The table of hidden paths skipped by the latest run."""
        return Table("raw", f"{self.raw.name}_skipped")

    @property
    def withdrawn(self) -> Table:
        """The table of withdrawn files and their row counts."""
        return Table("raw", f"{self.raw.name}_withdrawn")


@dataclass(frozen=True)
class Pipeline:
    """A source with its raw-to-curated transformation, change feed and business view."""

    source: Source
    curate: Callable[[DataFrame], DataFrame]
    feed: Feed
    view: View

    @property
    def curated(self) -> Table:
        """The curated table."""
        return self.view.source


SALES_WORKBOOKS = Source(
    "sales", XLSX, schemas.SALES, RAW_SALES, date_column="order_date"
)
BANK_JSON = Source("bank", JSON, schemas.CLIENTS, RAW_CLIENTS)

SALES_PIPELINE = Pipeline(
    SALES_WORKBOOKS, curate_traced_sales, ORDER_CHANGES, DAILY_SALES_REPORT
)
BANK_PIPELINE = Pipeline(BANK_JSON, curate_clients, CLIENT_CHANGES, CUSTOMER_CHURN_RISK)


def build_sales_pipeline(
    date_formats: Sequence[DateFormat] = DEFAULT_FORMATS,
    code_layout: CodeLayout = "positional",
) -> Pipeline:
    """Build a variant of :data:`SALES_PIPELINE` with custom date formats or a different product code layout."""
    source = replace(SALES_WORKBOOKS, date_formats=tuple(date_formats))
    return replace(
        SALES_PIPELINE,
        source=source,
        curate=partial(curate_traced_sales, layout=code_layout),
    )
