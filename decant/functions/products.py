"""Coffee product code parsing and sales line pricing."""

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    replace,
    split,
    substr,
    substring,
    when,
)

from decant.functions.numbers import nan_to_null
from decant.functions.rules import decode, impute

CodeLayout = Literal["positional", "delimited"]

# Lookups for a product code's type and roast letters, and fallback prices for lines with a missing price.
COFFEE_TYPES = {
    "R": "Regular",
    "E": "Espresso",
    "L": "Latte",
    "A": "Americano",
    "M": "Mocha",
}
ROAST_TYPES = {"S": "Light", "M": "Medium", "D": "Dark"}
FALLBACK_PRICES = {"R": 5.0, "E": 3.0, "L": 6.0, "A": 4.5, "M": 6.5}
UNKNOWN = "Unknown"
UNKNOWN_TYPE_PRICE = 5.0


class CodeSegments(NamedTuple):
    """The three segments of a product code, as string columns."""

    type: Column
    roast: Column
    size: Column


def split_product_code(code: Column, layout: CodeLayout = "positional") -> CodeSegments:
    """Split a product code into type, roast and size. Codes are not trimmed or uppercased.

    ``positional`` takes character 1, character 2 and the remainder, as in ``RM1``. ``delimited``
    also supports ``R-M-1``: a code whose second character is a hyphen is split on hyphens.
    """
    positional = CodeSegments(
        substring(code, 1, 1), substring(code, 2, 1), substr(code, lit(3))
    )
    if layout == "positional":
        return positional
    if layout != "delimited":
        raise ValueError(f"Unknown product code layout: {layout!r}")
    is_delimited = positional.roast == "-"
    parts = split(concat(code, lit("-")), "-")
    return CodeSegments(
        *(
            when(is_delimited, get(parts, i)).otherwise(segment)
            for i, segment in enumerate(positional)
        )
    )


def coffee_type(type_letter: Column) -> Column:
    """Map a type letter to its coffee type name, defaulting to ``Unknown``."""
    return decode(type_letter, COFFEE_TYPES, UNKNOWN)


def roast_type(roast_letter: Column) -> Column:
    """Map a roast letter to its roast name, defaulting to ``Unknown``."""
    return decode(roast_letter, ROAST_TYPES, UNKNOWN)


def fallback_price(type_letter: Column) -> Column:
    """Return the coffee type's fallback price, used when a line has no price."""
    return decode(type_letter, FALLBACK_PRICES, UNKNOWN_TYPE_PRICE)


def unit_price(price: Column, type_letter: Column) -> Column:
    """Impute null and NaN prices with the coffee type's fallback. Zero and negative prices are kept."""
    return impute(nan_to_null(price), type_letter, FALLBACK_PRICES, UNKNOWN_TYPE_PRICE)


def line_amount(price: Column, quantity: Column) -> Column:
    """Return the unrounded line amount, or null if the quantity is null."""
    return price * quantity


def product_key(code: Column) -> Column:
    """Remove hyphens from a product code so that ``R-M-1`` and ``RM1`` share the same key."""
    return replace(code, lit("-"))
