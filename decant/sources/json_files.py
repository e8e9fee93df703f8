"""Decode JSON documents into blocks (see :mod:`decant.sources.blocks`) with Spark's built-in JSON parser.

Three layouts are supported: ``records`` is an array of objects, ``lines`` has one object per non-blank
line, and ``columns`` maps each header to an object of values keyed by row label.

Spark's JSON data source is unsuitable here. It requires one schema for all files, but header spellings vary.
It also returns partial results for malformed files, whereas each file must be accepted or rejected as a whole.

Two parser limits are not configurable: a file with a key longer than 50,000 characters or a value nested
1,000 levels deep is treated as unreadable. The error message mentions parser limits as a possible cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    expr,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from decant.functions.arrays import has_duplicates, evaluate_once
from decant.sources import values
from decant.sources.blocks import FileFormat
from decant.sources.deliveries import DETECT_LAYOUT

LAYOUTS = ("records", "lines", "columns")

_OBJECT_TYPE = "map<string, string>"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "bad",
}

_ERROR_SQL = f"""
    CASE
        WHEN forall(objects, object -> object IS NOT NULL) THEN NULL
        WHEN layout IN {LAYOUTS}
            THEN format_string('not valid JSON in the layout %s, or beyond the limits of the parser', layout)
        ELSE format_string('unknown layout %s', layout)
    END"""

_KEYS_SQL = """
    array_distinct(if(layout = 'columns', map_keys(columns), flatten(transform(objects, row -> map_keys(row)))))"""


def decode_json(files: DataFrame) -> DataFrame:
    """Decode each file or split into one block according to its ``layout``. Duplicate keys keep the last value."""
    metadata_columns = [
        name for name in files.columns if name not in ("layout", "content")
    ]
    first_record = (
        col("first_record")
        if "first_record" in files.columns
        else lit(None).cast("bigint")
    )
    layout, text = col("layout"), col("text")
    needs_detection = (layout == DETECT_LAYOUT) & first_record.isNull()
    may_be_columns = (layout == "columns") | (
        needs_detection & text.rlike(rf"\A\s*+\{{\s*+{values.JSON_KEY}\s*+\{{")
    )
    detected_layout = (
        when(needs_detection & text.rlike(r"\A\s*+\["), "records")
        .when(forall(map_values("columns"), isnotnull), "columns")
        .otherwise("lines")
    )
    objects = (
        when(layout == "records", _parse_strict_json(text, f"array<{_OBJECT_TYPE}>"))
        .when(
            layout == "lines",
            transform(
                _split_nonblank_lines(text),
                lambda line: _parse_strict_json(line, _OBJECT_TYPE),
            ),
        )
        .otherwise(col("last_columns.value"))
    )
    deduped_objects = transform("objects", _deduplicate_keys)
    records = when(
        layout == "columns", _columns_to_records(col("last_columns"), deduped_objects)
    ).otherwise(
        transform(
            deduped_objects,
            lambda row, i: _record_struct(
                (zeroifnull(first_record) + i).cast("string"), row
            ),
        )
    )
    return (
        files.withColumn(
            "text",
            values.mark_string_values(expr("try_validate_utf8(string(content))")),
        )
        .withColumn("text", values.quote_long_numbers(text))
        .withColumn(
            "columns",
            when(
                may_be_columns, _parse_strict_json(text, f"map<string, {_OBJECT_TYPE}>")
            ),
        )
        .withColumn(
            "layout", when(layout == DETECT_LAYOUT, detected_layout).otherwise(layout)
        )
        .withColumn("last_columns", _last_entry_per_key(col("columns")))
        .withColumn("objects", objects)
        .withColumn("error", expr(_ERROR_SQL))
        .withColumn("keys", when(isnull("error"), expr(_KEYS_SQL)))
        .select(
            *metadata_columns,
            lit(0).alias("block_no"),
            "error",
            map_from_arrays("keys", "keys").alias("headers"),
            when(isnull("error"), records).alias("records"),
        )
    )


JSON = FileFormat(decode_json, string_kinds=(values.TEXT,))


def _record_struct(key: Column, cells: Column) -> Column:
    return struct(key.alias("record_key"), cells.alias("cells"))


def _columns_to_records(columns: Column, objects: Column) -> Column:
    """Transpose columns into records by sorting cells by row label and grouping consecutive equal labels."""

    def to_indexed_cells(column: Column, column_index: Column) -> Column:
        return transform(
            map_entries(column), lambda cell: cell.withField("place", column_index)
        )

    def group_by_row_label(cells: Column) -> Column:
        def build_entry(i: Column) -> Column:
            return struct(columns[cells[i]["place"]]["key"], cells[i]["value"])

        def build_record(start: Column, stop: Column) -> Column:
            return _record_struct(
                cells[start]["key"],
                map_from_entries(transform(sequence(start, stop - 1), build_entry)),
            )

        indices = sequence(lit(0), size(cells))
        boundaries = F.filter(
            indices,
            lambda i: ~get(cells, i)["key"].eqNullSafe(get(cells, i - 1)["key"]),
        )
        return evaluate_once(
            boundaries,
            lambda bounds: transform(
                F.slice(bounds, 2, size(bounds)),
                lambda stop, i: build_record(bounds[i], stop),
            ),
        )

    return evaluate_once(
        sort_array(flatten(transform(objects, to_indexed_cells))), group_by_row_label
    )


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one ``data_type`` value, returning null if it is invalid or has trailing content.

    The parser stops after the first value, so the text is wrapped in an envelope ending in a sentinel (``seal``)
    that the parser must reach. The sentinel is a string without the text marker, so no document can spoof it.
    """
    envelope = concat(lit('{"found":['), text, lit('],"seal":"intact"}'))

    def extract_single_value(parsed: Column) -> Column:
        items = parsed["found"]
        return when(
            (parsed["seal"] == "intact") & isnull(parsed["bad"]) & (size(items) == 1),
            get(items, 0),
        )

    schema = f"found array<{data_type}>, seal string, bad string"
    return evaluate_once(
        from_json(envelope, schema, _PARSER_OPTIONS), extract_single_value
    )


def _deduplicate_keys(json_object: Column) -> Column:
    deduped_object = map_from_entries(_last_entry_per_key(json_object))
    return when(has_duplicates(map_keys(json_object)), deduped_object).otherwise(
        json_object
    )


def _last_entry_per_key(json_object: Column) -> Column:
    """Return an object's ``(key, value)`` entries, keeping the last one per key. Relies on a stable sort."""

    def compare_keys(left: Column, right: Column) -> Column:
        left_key, right_key = left["key"], right["key"]
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    return evaluate_once(
        array_sort(map_entries(json_object), compare_keys),
        lambda pairs: F.filter(
            pairs, lambda pair, i: ~pair["key"].eqNullSafe(get(pairs, i + 1)["key"])
        ),
    )
