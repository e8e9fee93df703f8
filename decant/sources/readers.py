"""Read JSON files or workbooks into a single DataFrame with an explicit or inferred schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from decant.functions.text import snake_case
from decant.operators.columns import SchemaError
from decant.session import materialize
from decant.sources.blocks import (
    INFERRED_TYPES,
    FileFormat,
    inferred_type,
    list_file_columns,
    type_counts,
    to_typed_records,
)
from decant.sources.deliveries import DETECT_LAYOUT, read_input_files
from decant.sources.json_files import JSON
from decant.sources.values import KINDS
from decant.sources.workbooks import XLSX

_MAX_COLUMNS = 16_384


def read_json(
    spark: SparkSession,
    path: str,
    layout: str = DETECT_LAYOUT,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read records from a JSON file, folder or glob in the ``records``, ``columns`` or ``lines`` layout.

    See :func:`read_xlsx` for column naming, schema inference and error handling.
    """
    return _decode_records(read_input_files(spark, path, layout), JSON, schema)


def read_xlsx(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the first sheet of a workbook, or of every workbook in a folder or glob.

    Column names are the headers in snake case. If ``schema`` is omitted, it is inferred in an initial pass over
    all values (see :func:`infer_schema`). The read fails on an unreadable file, invalid headers or
    a type mismatch; :mod:`decant.plans.ingest` quarantines such files instead.
    """
    return _decode_records(read_input_files(spark, path), XLSX, schema)


def infer_schema(blocks: DataFrame) -> StructType:
    """Infer the narrowest type for each snake-case header across all files, defaulting to string for empty columns.

    Column order follows the first file by path, with new columns from later files appended.
    """
    types = (
        type_counts(blocks)
        .groupBy(snake_case(col("header")).alias("name"))
        .agg(*(F.sum(name).alias(name) for name in ("value_count", *INFERRED_TYPES)))
        .select(
            "name", replace(inferred_type(), lit("timestamp"), lit("timestamp_ntz"))
        )
    )
    names = collect_column_names(
        list_file_columns(blocks, "path").filter("name != ''"), ["path", "place"]
    )
    if not names:
        raise SchemaError(
            "A schema cannot be inferred from files without any named column."
        )
    types_by_name = dict(types.collect())
    return StructType.fromDDL(
        ", ".join(f"`{name}` {types_by_name.get(name, 'string')}" for name in names)
    )


def collect_column_names(columns: DataFrame, order_by: Sequence[str]) -> list[str]:
    """Collect distinct ``name`` values in order of first occurrence when sorted by ``order_by``.

    Raises ``SchemaError`` if there are more than ``_MAX_COLUMNS``.
    """
    first_occurrences = columns.groupBy("name").agg(
        F.min(struct(*order_by)).alias("first")
    )
    names = [
        row.name for row in first_occurrences.orderBy("first").take(_MAX_COLUMNS + 1)
    ]
    if len(names) > _MAX_COLUMNS:
        raise SchemaError(f"The files have more than {_MAX_COLUMNS} different columns.")
    return names


def _decode_records(
    files: DataFrame, file_format: FileFormat, schema: StructType | str | None
) -> DataFrame:
    blocks = (
        file_format.decode(files) if schema else materialize(file_format.decode(files))
    )
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = to_typed_records(
        blocks, schema or infer_schema(blocks), string_kinds=KINDS
    )
    return records.filter(_is_record_or_raise()).select("fields.*")


def _is_record_or_raise() -> Column:
    """Build a predicate that keeps record rows and raises on errors.

    Both checks share one expression so that a row carrying a file error cannot be filtered out first.
    """
    error_message = coalesce(
        concat("path", lit(": "), coalesce("error", "header_problem")),
        concat(
            lit("A value does not fit column "),
            "misfit",
            lit(" in record "),
            "record_key",
        ),
    )
    return when(error_message.isNull(), isnotnull("record_key")).otherwise(
        raise_error(error_message)
    )
