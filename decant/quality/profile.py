"""Profile every column of a table in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, get, length, lit, when
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType, StructField

# Values are unpivoted into one column (slot) per type to avoid precision loss or conversion to strings.
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double", "day": "date"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and range or maximum length. NaN counts as null."""
    stack_args = ", ".join(
        _column_slots_sql(position, field) for position, field in enumerate(df.schema)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (place, {', '.join(_SLOT_TYPES)})"
    )
    value_counts_df = unpivoted_df.groupBy("place", *_SLOT_TYPES).count()

    # Zero-count placeholder rows ensure every column is profiled even when the table is empty.
    placeholders_df = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS place", "0L AS count")
    is_missing = expr(" AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES))
    numeric_value = coalesce(col("whole").cast("double"), "real")
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_missing, col("count"))).alias("null_count"),
            count_if(~is_missing).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
            F.max(length("text")).alias("max_length"),
        )
        .withColumn("place", get(lit(df.columns), "place"))
        .withColumnRenamed("place", "column_name")
    )


def _column_slots_sql(position: int, field: StructField) -> str:
    """Build the ``stack`` arguments for a column: its position, then one SQL expression per type slot."""
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, IntegralType):
        slot_exprs = {"whole": quoted_name}
    elif isinstance(field.dataType, FloatType | DoubleType):
        slot_exprs = {"real": f"nanvl({quoted_name}, NULL)"}
    elif isinstance(field.dataType, DateType):
        slot_exprs = {"day": quoted_name}
    else:
        slot_exprs = {"text": quoted_name}
    cast_exprs = (
        f"CAST({slot_exprs.get(slot, 'NULL')} AS {data_type})"
        for slot, data_type in _SLOT_TYPES.items()
    )
    return ", ".join([str(position), *cast_exprs])
