"""Format-independent intermediate representation of input files, and transformations on it.

A decoder turns each file into one or more *blocks*. A block is a row with the file's metadata columns (all
except ``layout`` and ``content``) plus:

``block_no``
    Zero-based index of the block within the file.
``error``
    The reason the file is unreadable, or null. An unreadable file has one block with no headers or records.
``headers``
    All raw headers in file order, mapped by column key (the position in a sheet, or the JSON key).
``records``
    A batch of the file's rows, each with a ``record_key`` and a ``cells`` map from column key to value
    (see :mod:`decant.sources.values`).

Each split of a large file is decoded independently under the same ``file_id``, so errors and headers
must be aggregated by that ID.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from decant.functions.arrays import lookup_by_key, evaluate_once, find_duplicates
from decant.functions.numbers import try_whole_number
from decant.functions.text import snake_case
from decant.sources import values

# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = ("bigint", "double", "timestamp", "boolean")


class FileFormat(NamedTuple):
    """A file format's block decoder and the value kinds its string columns accept."""

    decode: Callable[[DataFrame], DataFrame]
    string_kinds: tuple[str, ...]


def list_file_columns(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per readable file and snake-case column ``name``, including columns with no values.

    Sorting by ``place`` gives the column order within the file.
    """
    split_offset = col("first_record") if "first_record" in blocks.columns else lit(0)
    return (
        blocks.select(
            "file_id",
            *extra_columns,
            split_offset.alias("piece"),
            posexplode("headers"),
        )
        .groupBy("file_id", *extra_columns, snake_case(col("value")).alias("name"))
        .agg(F.min(struct("piece", "pos")).alias("place"))
    )


def with_header_checks(
    blocks: DataFrame, required_column: str | None = None
) -> DataFrame:
    """Add ``names``, ``header_problem`` (null if valid) and ``piece_headers`` (set only for file splits)."""
    is_split = (
        isnotnull("first_record") if "first_record" in blocks.columns else lit(False)
    )
    split_headers = when(is_split, sort_array(map_values("headers")))
    return with_normalized_names(blocks).withColumns(
        {
            "header_problem": _header_error(required_column),
            "piece_headers": split_headers,
        }
    )


def file_header_error() -> Column:
    """Aggregate a file's :func:`with_header_checks` rows into one header error, including collisions across splits."""
    names = transform(array_distinct(flatten(collect_set("piece_headers"))), snake_case)
    return coalesce(
        F.max("header_problem"), evaluate_once(names, _name_collision_error)
    ).alias("header_problem")


def with_normalized_names(blocks: DataFrame) -> DataFrame:
    """Add ``names``: the headers in snake case, in the order of ``headers``."""
    return blocks.withColumn("names", transform(map_values("headers"), snake_case))


def explode_cells(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``value``, with its ``record_key``, column ``key`` and ``kind``, plus one per ``error``."""
    metadata_columns = ["file_id", "error", *extra_columns]
    return (
        blocks.select(*metadata_columns, inline_outer("records"))
        .select(*metadata_columns, "record_key", explode_outer("cells"))
        .filter("value IS NOT NULL OR error IS NOT NULL")
        .withColumn("kind", when(isnull("error"), values.value_kind(col("value"))))
    )


def type_counts(blocks: DataFrame) -> DataFrame:
    """Count all values (``value_count``) and those matching each candidate type, per readable file and header."""
    kind = col("kind")
    type_predicates = {
        "bigint": (kind == values.NUMBER) & isnotnull(try_whole_number(col("value"))),
        "double": kind == values.NUMBER,
        "timestamp": kind == values.DATE,
        "boolean": kind == values.BOOLEAN,
    }
    counts = (count_if(type_predicates[name]).alias(name) for name in INFERRED_TYPES)
    # A filter on the header itself would be pushed down below the decoder, making it run twice.
    return (
        explode_cells(blocks, "headers")
        .withColumn("header", try_element_at("headers", "key"))
        .groupBy("file_id", "header")
        .agg(count("header").alias("value_count"), *counts)
        .filter("value_count > 0")
    )


def inferred_type() -> Column:
    """Infer the narrowest type that matches every value, using the output columns of :func:`type_counts`."""
    candidates = (
        when(expr(f"`{name}` = value_count"), name) for name in INFERRED_TYPES
    )
    return coalesce(*candidates, lit("string"))


def to_typed_records(
    blocks: DataFrame,
    schema: StructType,
    string_kinds: Sequence[str],
    date_column: str | None = None,
) -> DataFrame:
    """Return one row per record, with a ``fields`` struct of the ``schema`` columns matched by snake-case header.

    ``misfit`` names a column whose value failed to cast and was set to null. If given, ``date_column`` is
    required and stays untyped, because parsing it depends on the whole file. A block with no records yields
    one row with a null ``record_key``. File metadata columns (except ``file_id``), ``error``,
    ``header_problem`` and ``piece_headers`` are populated only in the first row of each block.
    """
    # Process columns of the same type as one array to keep the query plan small for wide tables.
    columns_by_type: dict[str, list[str]] = defaultdict(list)
    for field in schema:
        columns_by_type[
            "untyped" if field.name == date_column else field.dataType.simpleString()
        ].append(field.name)
    metadata_columns = [
        name
        for name in blocks.columns
        if name not in ("file_id", "block_no", "headers", "records")
    ]
    metadata_columns += ["header_problem", "piece_headers"]

    def cast_values(dtype: str) -> Column:
        if dtype == "untyped":
            return col(f"given_{dtype}")
        return transform(
            f"given_{dtype}",
            lambda value: values.try_cast_value(value, dtype, string_kinds),
        )

    header_keys = {
        f"keys_{dtype}": _find_header_keys(names)
        for dtype, names in columns_by_type.items()
    }
    raw_values = {
        f"given_{dtype}": _get_cells_by_key(f"keys_{dtype}", len(names))
        for dtype, names in columns_by_type.items()
    }
    mismatches = (
        _first_type_mismatch(f"given_{dtype}", f"typed_{dtype}", names)
        for dtype, names in columns_by_type.items()
    )
    field_exprs = {
        name: f"typed_{dtype}[{i}]"
        for dtype, names in columns_by_type.items()
        for i, name in enumerate(names)
    }
    return (
        with_header_checks(blocks, date_column)
        .withColumns(header_keys)
        .selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .withColumns(raw_values)
        .withColumns(
            {f"typed_{dtype}": cast_values(dtype) for dtype in columns_by_type}
        )
        .withColumn("misfit", coalesce(*mismatches))
        .selectExpr(
            "file_id",
            *(f"if(position > 0, NULL, {name}) AS {name}" for name in metadata_columns),
            "record.record_key",
            "misfit",
            f"struct({', '.join(f'{field_exprs[name]} AS `{name}`' for name in schema.names)}) AS fields",
        )
    )


def _header_error(required_column: str | None) -> Column:
    invalid_header = lookup_by_key(map_values("headers"), col("names"), lit(""))
    errors = [
        concat(lit("no name is left of the header "), invalid_header),
        _name_collision_error(col("names")),
    ]
    if required_column:
        errors.append(
            when(
                ~array_contains("names", required_column),
                f"no column {required_column}",
            )
        )
    return coalesce(*errors)


def _name_collision_error(names: Column) -> Column:
    return concat(lit("headers collide in the name "), get(find_duplicates(names), 0))


def _find_header_keys(names: list[str]) -> Column:
    return transform(
        lit(names), lambda name: lookup_by_key(map_keys("headers"), col("names"), name)
    )


def _get_cells_by_key(keys_column: str, num_keys: int) -> Column:
    """Look up cells by key. Unrolled because map lookups inside a lambda are interpreted and several times slower."""
    return expr(
        f"array({', '.join(f'record.cells[{keys_column}[{i}]]' for i in range(num_keys))})"
    )


def _first_type_mismatch(
    raw_column: str, typed_column: str, names: list[str]
) -> Column:
    cast_failed = expr(
        f"zip_with({raw_column}, {typed_column}, (given, typed) -> given IS NOT NULL AND typed IS NULL)"
    )
    return lookup_by_key(lit(names), cast_failed, lit(True))
