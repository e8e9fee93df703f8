"""Normalization of column headers and free text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

# Word separator in headers: any run of characters other than ASCII letters and digits.
_SEPARATORS = "[^a-zA-Z0-9]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def snake_case(header: Column) -> Column:
    """A header's words in lower case, joined by ``_``: ``Unit Price ($)`` becomes ``unit_price``."""
    return ascii_lower(btrim(regexp_replace(header, _SEPARATORS, "_"), lit("_")))


def snake_case_name(header: str) -> str:
    """Convert a DataFrame column name to snake case, using the same rules as :func:`snake_case`."""
    return "_".join(word.lower() for word in re.split(_SEPARATORS, header) if word)


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return when(trim(text) != "", trim(text))


def normalize_email(text: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no ``@``."""
    return when(text.contains("@"), ascii_lower(trim(text)))


def category_label(text: Column) -> Column:
    """Trim and lowercase a category, returning ``unknown`` if it is null or blank."""
    return coalesce(lower(trim_to_null(text)), lit("unknown"))
