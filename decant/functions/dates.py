"""Date parsing for spreadsheet serial numbers and strings. All functions are time zone independent."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    expr,
    floor,
    month,
    regexp_replace,
    trim,
    trunc,
    when,
    year,
)

# Epoch (day 0) of spreadsheet serial numbers, and the inclusive range of valid order dates.
SERIAL_EPOCH = datetime.date(1899, 12, 30)
FIRST_VALID_DAY = datetime.date(1677, 9, 22)
LAST_VALID_DAY = datetime.date(2262, 4, 11)


class DateFormat(NamedTuple):
    """A regex matching a full date string, and a replacement that orders its groups as year-month-day."""

    pattern: str
    as_iso: str


ISO_DATE = DateFormat(r"(\d{4}-\d\d-\d\d)", "$1")
ISO_DATE_TIME = DateFormat(
    r"(\d{4}-\d\d-\d\d)[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d", "$1"
)
MONTH_FIRST = DateFormat(r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2")
DAY_FIRST = DateFormat(r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$2-$1")
YEAR_FIRST = DateFormat(r"(\d{4})/(\d\d?)/(\d\d?)", "$1-$2-$3")

DEFAULT_FORMATS = (ISO_DATE, ISO_DATE_TIME, MONTH_FIRST)
NAMED_FORMATS = {
    "iso": ISO_DATE,
    "iso-time": ISO_DATE_TIME,
    "month-first": MONTH_FIRST,
    "day-first": DAY_FIRST,
    "year-first": YEAR_FIRST,
}


def date_literal(date: datetime.date) -> Column:
    """Return a date as a literal column."""
    return expr(f"DATE '{date.isoformat()}'")


def valid_date_or_null(date: Column) -> Column:
    """Return the date if it is within the valid range, otherwise null."""
    return when(
        date.between(date_literal(FIRST_VALID_DAY), date_literal(LAST_VALID_DAY)), date
    )


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date. NaN and out-of-range values become null."""
    min_serial, max_serial = (
        (bound - SERIAL_EPOCH).days for bound in (FIRST_VALID_DAY, LAST_VALID_DAY)
    )
    date = date_add(date_literal(SERIAL_EPOCH), floor(serial).cast("int"))
    return when((serial >= min_serial) & (serial < max_serial + 1), date)


def text_to_date(
    text: Column, formats: Sequence[DateFormat] = DEFAULT_FORMATS
) -> Column:
    """Parse a trimmed string with the first format that fully matches. Invalid dates become null.

    Each value is parsed independently, so the result does not depend on row order.
    """
    text = trim(text)

    def parse(date_format: DateFormat) -> Column:
        anchored = rf"\A{date_format.pattern}\z"
        return when(
            text.rlike(anchored),
            regexp_replace(text, anchored, date_format.as_iso).try_cast("date"),
        )

    return valid_date_or_null(coalesce(*map(parse, formats)))


def iso_date(date: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return date.cast("date").cast("string")


def iso_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return regexp_replace(iso_date(date), r"-\d\d\z", "")


def iso_year(date: Column) -> Column:
    """Format a date as ``YYYY``."""
    return regexp_replace(iso_date(date), r"-\d\d-\d\d\z", "")


def month_start(date: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date.cast("date"), "month")


def month_number(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1
