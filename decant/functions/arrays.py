"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    get,
    size,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside array lambdas, Spark re-evaluates an expression for every reference and every element.
    """
    return transform(array(value), func)[0]


def has_duplicates(items: Column) -> Column:
    """Return whether an array contains duplicate values."""
    return size(array_distinct(items)) < size(items)


def find_duplicates(items: Column) -> Column:
    """Return the elements that duplicate an earlier element, or null if there are none."""
    return when(
        has_duplicates(items),
        F.filter(items, lambda item, i: array_position(items, item) <= i),
    )


def lookup_by_key(items: Column, keys: Column, key: Column) -> Column:
    """Return the item at the first index of ``key`` in the parallel array ``keys``, or null if not found."""
    return get(items, array_position(keys, key).cast("int") - 1)
