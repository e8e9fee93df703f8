"""Order-dependent operators that avoid sorting all rows of a hot key in one task.

A window partitioned by key sends all rows of a hot key to one task. These operators instead
range-partition the rows evenly, process each partition independently, and exchange only a few rows
per partition to handle the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from decant.session import materialize

_RANGE_PARTITION_ID = "_slice"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``. Also supports streaming in update mode.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key by ``order_by``, with a 1-based ``rank`` column.

    For limits up to 1,000, Spark applies the rank filter both before and after the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add per-key sums for each value column: ``<name>_before`` over preceding rows, ``<name>_total`` over all.

    Keys and values must not be null, and ``order_by`` must be unique within a key.
    """
    # Range boundaries are sampled, so materialise to ensure both reads below see the same partitions.
    partitioned = materialize(_range_partition(df, [*keys, order_by]))
    key_window = Window.partitionBy(*keys)
    offset_window = key_window.orderBy(_RANGE_PARTITION_ID)
    offsets = (
        partitioned.groupBy(*keys, _RANGE_PARTITION_ID)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            _RANGE_PARTITION_ID,
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_before")
                for name in value_cols
            ),
            *(
                (F.sum(name).over(key_window) - col(name)).alias(f"{name}_total")
                for name in value_cols
            ),
            (count("*").over(key_window) > 1).alias("_is_cut"),
        )
        .filter("_is_cut")
        .drop("_is_cut")
    )
    partition_window = Window.partitionBy(*keys, _RANGE_PARTITION_ID)
    running_window = partition_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in value_cols:
        totals[f"{name}_before"] = (
            zeroifnull(f"{name}_before") + F.sum(name).over(running_window) - col(name)
        )
        totals[f"{name}_total"] = zeroifnull(f"{name}_total") + F.sum(name).over(
            partition_window
        )
    # Safe to broadcast: a boundary splits at most one key, so there are at most two offset rows per partition.
    return (
        partitioned.join(broadcast(offsets), [*keys, _RANGE_PARTITION_ID], "left")
        .withColumns(totals)
        .drop(_RANGE_PARTITION_ID)
    )


def median_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, averaging the middle two for even counts.

    Avoids Spark's built-in median, which holds all distinct values of a key in one task's memory.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    middle_values = with_running_totals(counts, keys, value_col, ["count"]).filter(
        "2 * count_before <= count_total AND count_total <= 2 * (count_before + count)"
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def find_state_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Return each key's first row and every row where ``state_col`` changes.

    Adds ``previous_state`` and ``run_end``, the value of the first ``order_by`` column at the key's next
    change. Each is null if no such row exists. ``state_col`` and ``order_by`` must not be null, and
    ``order_by`` must be unique within a key. If the key predicate ``is_hot`` is given, only matching keys
    are range-partitioned, and the rest need one shuffle instead of three.
    """
    if is_hot is None:
        return _find_state_changes_by_range(df, keys, order_by, state_col)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_hot = is_hot.eqNullSafe(True)
    return (
        df.filter(~is_hot)
        .withColumn("previous_state", lag(state_col).over(key_window))
        .filter(~col(state_col).eqNullSafe(col("previous_state")))
        .withColumn("run_end", lead(order_by[0]).over(key_window))
        .unionByName(
            _find_state_changes_by_range(df.filter(is_hot), keys, order_by, state_col)
        )
    )


def _find_state_changes_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    partition_window = Window.partitionBy(*keys, _RANGE_PARTITION_ID).orderBy(*order_by)
    local_run_starts = (
        _range_partition(df, [*keys, *order_by])
        .withColumn(
            "_continues",
            col(state_col).eqNullSafe(lag(state_col).over(partition_window)),
        )
        .filter("NOT _continues")
        .withColumns(
            {
                "_position": row_number().over(partition_window),
                "previous_state": lag(state_col).over(partition_window),
                "run_end": lead(order_by[0]).over(partition_window),
            }
        )
    )
    # A partition's first run may continue the previous partition's last run, which then ends where the
    # second run starts. Reconcile each partition's first, second and last runs under partition ID -1.
    is_first = col("_position") == 1
    is_boundary = (col("_position") <= 2) | isnull("run_end")
    state_before_boundary = lag(state_col).over(partition_window)
    return (
        local_run_starts.withColumn(
            _RANGE_PARTITION_ID,
            when(is_boundary, -1).otherwise(col(_RANGE_PARTITION_ID)),
        )
        .withColumns(
            {
                "_continues": is_first
                & col(state_col).eqNullSafe(state_before_boundary),
                "previous_state": when(is_first, state_before_boundary).otherwise(
                    col("previous_state")
                ),
            }
        )
        .filter("NOT _continues")
        .withColumn(
            "run_end", coalesce("run_end", lead(order_by[0]).over(partition_window))
        )
        .drop(_RANGE_PARTITION_ID, "_position", "_continues")
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        _RANGE_PARTITION_ID, spark_partition_id()
    )
