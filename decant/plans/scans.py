"""Inspect the values, headers, types and schema drift of input files without enforcing a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    size,
    transform_values,
    when,
)

from decant.functions.arrays import find_duplicates
from decant.functions.dates import month_start
from decant.functions.rules import decode
from decant.functions.text import snake_case
from decant.operators.lookup import Lookup
from decant.plans.branches import Source
from decant.session import default_settings
from decant.sources import blocks, values
from decant.sources.deliveries import (
    DECODING_SETTINGS,
    get_file_read_settings,
    read_input_files,
)
from decant.sources.json_files import decode_json
from decant.sources.workbooks import decode_workbooks
from decant.storage import Table, Warehouse

JSON_FIELDS = Table("raw", "json_fields")
UNREADABLE_JSON = Table("raw", "unreadable_json_files")
WORKBOOK_CELLS = Table("raw", "workbook_cells")
UNREADABLE_WORKBOOKS = Table("raw", "unreadable_workbooks")


def scan_json(warehouse: Warehouse, folder: str) -> DataFrame:
    """Extract every non-null field and its value kind from the records in a folder of JSON files.

    Files with any invalid content produce no rows and are listed in ``raw.unreadable_json_files``.
    """
    decoded_df = decode_json(read_input_files(warehouse.spark, folder))
    fields_df = _store_cells_and_errors(
        warehouse, decoded_df, JSON_FIELDS, UNREADABLE_JSON
    )
    return fields_df.selectExpr(
        "file_id", "record_key", "key AS header", "kind", "number_value", "text_value"
    )


def scan_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Extract every non-missing cell and its value kind from each workbook's first sheet, including headers.

    Unreadable files produce no rows and are listed in ``raw.unreadable_workbooks``.
    """
    decoded_df = decode_workbooks(
        read_input_files(warehouse.spark, folder), keep_header_row=True
    )
    return _store_cells_and_errors(
        warehouse, decoded_df, WORKBOOK_CELLS, UNREADABLE_WORKBOOKS
    ).selectExpr(
        "file_id",
        "int(record_key) AS row_no",
        "key AS col_no",
        "kind",
        "text_value",
        "number_value",
        "time_value",
    )


def _store_cells_and_errors(
    warehouse: Warehouse, decoded_df: DataFrame, table: Table, error_table: Table
) -> DataFrame:
    """Write cells and errors together so the files are scanned only once, and return the valid cells."""
    with_path_df = decoded_df.withColumn("error", concat("path", lit(": "), "error"))
    with default_settings(
        warehouse.spark, get_file_read_settings(warehouse.spark) | DECODING_SETTINGS
    ):
        cells_df = warehouse.replace(table, blocks.explode_cells(with_path_df))
    errors_df = cells_df.filter("error IS NOT NULL").selectExpr(
        "file_id", "error AS reason"
    )
    if "first_record" in decoded_df.columns:
        # An error in any chunk rejects the entire file.
        errors_df = errors_df.groupBy("file_id").agg(F.min("reason").alias("reason"))
        cells_df = Lookup(errors_df, ["file_id"]).others(cells_df)
    warehouse.replace(error_table, errors_df)
    value = col("value")
    return cells_df.filter("error IS NULL").withColumns(
        {
            "text_value": values.as_text(value, (values.TEXT, values.BOOLEAN)),
            "number_value": when(col("kind") == values.NUMBER, values.number(value)),
            "time_value": values.try_cast_value(value, "timestamp_ntz"),
        }
    )


def header_names(source: Source, files: DataFrame) -> DataFrame:
    """Map each readable file's distinct headers to snake-case names, flagging empty names and collisions."""
    problem_sql = "CASE WHEN column_name = '' THEN 'empty' WHEN array_contains(repeated, column_name) THEN 'collision' END"
    return (
        _read_file_headers(source, files)
        .withColumn("repeated", find_duplicates(col("names")))
        .selectExpr(
            "*",
            "inline(array_distinct(arrays_zip(map_values(headers), names))) AS (header, column_name)",
        )
        .selectExpr("file_id", "header", "column_name", f"{problem_sql} AS problem")
    )


def column_types(source: Source, files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each non-empty column in each readable file."""
    counts_df = blocks.type_counts(source.file_format.decode(files))
    return counts_df.select(
        "file_id",
        "header",
        blocks.inferred_type().alias("inferred_type"),
        "value_count",
    )


def misfit_values(source: Source, files: DataFrame) -> DataFrame:
    """Return every value that cannot be cast to its declared type, so the sender can fix them all at once.

    The audit reports only the first. Dates are excluded because an invalid date drops only its row, not the file.
    """
    declared_types = {
        field.name: field.dataType.simpleString() for field in source.schema
    }
    declared_types.pop(source.date_column, None)
    type_by_key = transform_values(
        "headers", lambda _, header: decode(snake_case(header), declared_types, "any")
    )
    value = col("value")
    column_type = col("column_type")
    cast_failures = (
        when(
            column_type == dtype,
            isnull(
                values.try_cast_value(value, dtype, source.file_format.string_kinds)
            ),
        )
        for dtype in sorted(set(declared_types.values()))
    )
    return (
        blocks.explode_cells(
            source.file_format.decode(files).withColumn("types", type_by_key),
            "headers",
            "types",
        )
        .withColumn("column_type", expr("nvl(types[key], 'any')"))
        .filter(coalesce(*cast_failures))
        .withColumns(
            {
                "header": expr("headers[key]"),
                "value": values.as_text(value, values.KINDS),
            }
        )
        .select("file_id", "record_key", "header", "column_type", "kind", "value")
    )


def schema_drift(source: Source, files: DataFrame) -> DataFrame:
    """Count the files missing each declared column or containing each extra column, by month received."""
    declared_columns = lit(source.schema.names)
    column_diffs = create_map(
        lit("missing"),
        array_except(declared_columns, "names"),
        lit("extra"),
        array_except("names", declared_columns),
    )
    return (
        _read_file_headers(source, files)
        .select(
            "received_at",
            explode(when(size("names") > 0, column_diffs)).alias("drift", "names"),
        )
        .withColumn("column_name", explode("names"))
        .groupBy(month_start(col("received_at")).alias("month"), "column_name", "drift")
        .agg(count("*").alias("file_count"), F.min("received_at").alias("first_seen"))
    )


def _read_file_headers(source: Source, files: DataFrame) -> DataFrame:
    return blocks.with_normalized_names(
        source.file_format.decode(files).filter("block_no = 0")
    )
