"""Generic building blocks for business rules: code lookups, imputation, flags and classification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at, when

Constant = str | int | float


def decode(
    code: Column, mapping: Mapping[Constant, Constant], default: Constant
) -> Column:
    """Look up a code in a small mapping, returning ``default`` for null and unmapped codes."""
    lookup_map = expr(
        f"map({', '.join(sql_literal(item) for entry in mapping.items() for item in entry)})"
    )
    return coalesce(try_element_at(lookup_map, code), lit(default))


def impute(
    value: Column,
    code: Column,
    fallbacks: Mapping[Constant, Constant],
    default: Constant,
) -> Column:
    """Fill null values with the fallback for ``code``."""
    return coalesce(value, decode(code, fallbacks, default))


def flag_not_equal(value: Column, expected: Constant) -> Column:
    """Return 0 if the value equals ``expected``, otherwise 1 (including for null)."""
    return when(value == expected, 0).otherwise(1)


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_literal(value: Constant) -> str:
    """Render a constant as Spark SQL. Floats are cast to double because a bare ``1.5`` parses as a decimal."""
    if isinstance(value, str):
        return sql_string_literal(value)
    return f"double('{value}')" if isinstance(value, float) else str(value)


def classify_sql(rules: Sequence[tuple[str, str]], default: str) -> str:
    """Build a SQL ``CASE`` expression returning the label of the first matching ``(condition, label)`` rule.

    Rules are SQL strings so that DataFrames and published views can share one definition.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_string_literal(label)}"
        for condition, label in rules
    )
    return f"CASE {when_clauses} ELSE {sql_string_literal(default)} END"


def classify(rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Return the :func:`classify_sql` expression as a column."""
    return expr(classify_sql(rules, default))
