"""Strict numeric parsing and null-safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    repeat,
    rtrim,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from decant.functions.arrays import evaluate_once

# Matches a decimal number with optional sign, point, exponent and surrounding spaces. A plain cast
# would also accept "1d", "0x1p3" and "NaN".
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

_DECIMAL_PARTS = r"([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"
_BIGINT_DIGITS = 19


def try_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other string."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def try_whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint if it is an in-range integer (e.g. ``2.0``, ``1e3``), otherwise null.

    Checks the digits and exponent directly, as a double would round ``2.00000000000000001`` and ``1e-400`` to integers.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(trim(text), _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    shift = zeroifnull(exponent.try_cast("double")) - length(fraction)
    parts = struct(
        sign.alias("sign"),
        concat(integer, fraction).alias("digits"),
        shift.alias("shift"),
    )

    def parts_to_bigint(number: Column) -> Column:
        digits, zero = number["digits"], lit("0")
        significant = btrim(digits, zero)
        trailing_zeros = number["shift"] + length(digits) - length(rtrim(digits, zero))
        expanded = concat(
            number["sign"], significant, repeat(zero, trailing_zeros.cast("int"))
        )
        return when(significant == "", 0).when(
            trailing_zeros.between(0, _BIGINT_DIGITS), expanded.try_cast("bigint")
        )

    is_plain_integer = text.rlike(r"\A-?[0-9]{1,18}(?:\.0*+)?\z")
    return when(is_plain_integer, substring_index(text, ".", 1).cast("bigint")).when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), evaluate_once(parts, parts_to_bigint)
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since ``coalesce`` and aggregate functions do not treat NaN as missing."""
    return nanvl(number, lit(None))


def finite_or_null(number: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = number.cast("double")
    return when(F.abs(number) < math.inf, number)


def sum_or_zero(number: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(number), lit(0))
