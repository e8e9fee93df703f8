"""Repair the date column of sheets whose cells have already been extracted.

Each sheet row stores its date in one of ``date_time``, ``date_text`` or ``date_serial``.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from decant.functions.dates import serial_to_date, text_to_date, valid_date_or_null
from decant.functions.numbers import nan_to_null, sum_or_zero
from decant.operators.lookup import Lookup

logger = logging.getLogger(__name__)


class RepairedRows(NamedTuple):
    """The rows with a valid date and the number of rows dropped for a missing or invalid date."""

    rows: DataFrame
    dropped_count: int


def repair_sheet_dates(sheet_rows_df: DataFrame) -> RepairedRows:
    """Add ``order_date`` and the sheet's ``column_kind`` to each row, and drop rows without a valid date.

    The kind is ``datetime``, ``text`` or ``serial`` if all of a sheet's date cells share that type, otherwise
    ``mixed``. Numbers in a mixed column are treated as invalid, since they are more likely typos than dates.
    """
    cell_kind = (
        when(isnotnull("date_time"), "datetime")
        .when(isnotnull("date_text"), "text")
        .when(nan_to_null(col("date_serial")).isNotNull(), "serial")
    )
    parsed_date = (
        when(cell_kind == "datetime", valid_date_or_null(col("date_time").cast("date")))
        .when(cell_kind == "text", text_to_date(col("date_text")))
        .otherwise(serial_to_date(col("date_serial")))
    )
    parsed_df = sheet_rows_df.withColumns(
        {"kind": cell_kind, "order_date": parsed_date}
    ).drop("date_time", "date_text", "date_serial")

    uniform_kind_cases = [
        when(count_if(col("kind") == kind) == count("kind"), kind)
        for kind in ("datetime", "text", "serial")
    ]
    column_kind = coalesce(*uniform_kind_cases, lit("mixed"))
    valid_serial_count = count_if(expr("kind = 'serial' AND order_date IS NOT NULL"))
    dropped_per_sheet = count_if(isnull("order_date")) + when(
        column_kind == "mixed", valid_serial_count
    ).otherwise(0)
    sheet_lookup = Lookup(
        parsed_df.groupBy("sheet_id").agg(
            column_kind.alias("column_kind"), dropped_per_sheet.alias("dropped")
        ),
        ["sheet_id"],
        dropped=sum_or_zero("dropped"),
    )
    dropped_count = sheet_lookup.measured["dropped"]
    logger.info("Dropping %d sheet rows for their date.", dropped_count)

    valid_df = sheet_lookup.matching(parsed_df).filter(
        "order_date IS NOT NULL AND (kind != 'serial' OR column_kind = 'serial')"
    )
    return RepairedRows(valid_df.drop("kind", "dropped"), dropped_count)
