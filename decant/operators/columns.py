"""Column operators: name normalisation, null filtering, date parsing and schema enforcement."""

from collections import Counter
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from decant.functions.dates import (
    DEFAULT_FORMATS,
    DateFormat,
    serial_to_date,
    text_to_date,
    valid_date_or_null,
)
from decant.functions.numbers import nan_to_null, try_number, try_whole_number
from decant.functions.text import snake_case_name

ExtraColumns = Literal["error", "drop"]

_DATE_LIKE_TYPES = (DateType, TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a DataFrame's columns cannot be matched to the expected schema."""


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raises if a resulting name is empty or duplicated."""
    names = [snake_case_name(header) for header in df.columns]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise SchemaError(
            f"These headers give empty or colliding names: {invalid_headers}"
        )
    return df.toDF(*names)


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(isnotnull(quoted_col(name)))
    return df


def normalize_date(
    df: DataFrame, name: str, formats: Sequence[DateFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Convert a column to dates according to its data type; invalid values become null.

    Numbers are treated as spreadsheet serial dates, strings are parsed, and timestamps are truncated.
    """
    value = quoted_col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return df.withColumn(name, serial_to_date(value))
    if isinstance(data_type, StringType):
        return df.withColumn(name, text_to_date(value, formats))
    if isinstance(data_type, _DATE_LIKE_TYPES):
        return df.withColumn(name, valid_date_or_null(value.cast("date")))
    raise SchemaError(
        f"Column {name} of type {data_type.simpleString()} cannot hold dates."
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, extra: ExtraColumns = "error"
) -> DataFrame:
    """Select and cast columns by name so that ``df`` matches ``schema`` exactly.

    Missing columns and NaN become null. Extra columns raise unless ``extra`` is ``"drop"``. A value that
    cannot be safely cast, such as 2.5 to bigint, fails the job when the result is evaluated.
    """
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols and extra != "drop":
        raise SchemaError(f"These columns are not declared: {extra_cols}")
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_or_raise(field, source_types.get(field.name)).alias(field.name)
            for field in schema
        )
    )


def _cast_or_raise(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    value = quoted_col(field.name)
    if isinstance(source_type, FloatType | DoubleType):
        value = nan_to_null(value)
    if source_type == field.dataType:
        return value
    converted = _try_strict_cast(value, source_type, field.dataType)
    error_message = concat(
        lit(f"Value does not fit column {field.name}: "), value.cast("string")
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(error_message)))


def _try_strict_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null where a plain cast would truncate or parse leniently."""
    if isinstance(target_type, IntegralType):
        return try_whole_number(value.cast("string")).try_cast(target_type)
    if isinstance(target_type, NumericType) and not isinstance(
        source_type, NumericType
    ):
        return try_number(value.cast("string")).try_cast(target_type)
    if isinstance(target_type, DateType) and not isinstance(
        source_type, _DATE_LIKE_TYPES
    ):
        return text_to_date(value.cast("string"))
    return value.try_cast(target_type)
