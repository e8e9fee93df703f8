"""Skew-tolerant joins against a lookup table with one row per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
)

from decant.functions.numbers import sum_or_zero
from decant.session import materialize_with_metrics

_SALT = "_salt"

# Keys outside the top 1,000 each account for under 0.1% of the rows, and are joined without salting.
_MAX_SALTED_KEYS = 1000

# Salts are hashed to partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 8


class Lookup:
    """A lookup table with at most one row per join key, for joining to DataFrames that may have hot keys.

    The table is materialised once and its size estimated. If it fits within the session's broadcast threshold,
    it is broadcast to avoid a shuffle. Otherwise hot keys are salted across all shuffle partitions and only
    their lookup rows are replicated. AQE skew join handling is not a substitute: it skips joins where one
    side comes directly from an aggregation on the same key.

    Detecting hot keys takes a pass over the key columns, so the input ``df`` should be cheap to read twice.
    Join keys must have the same types on both sides, and null keys never match. Additional ``metrics`` on
    the table need no extra pass; their values are available in ``measured``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], **metrics: Column
    ) -> None:
        self.keys = list(keys)
        if isinstance(table.schema[self.keys[0]].dataType, IntegralType | StringType):
            metrics |= {
                "lowest_key": F.min(self.keys[0]),
                "highest_key": F.max(self.keys[0]),
            }
        self.table, self.measured = materialize_with_metrics(
            table,
            rows=F.count("*"),
            bytes=sum_or_zero(_estimate_row_size(table.schema)),
            **metrics,
        )
        self.row_count: int = self.measured["rows"]
        self.is_small = self.measured["bytes"] <= _get_broadcast_threshold(
            table.sparkSession
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table. Lookup columns are null for unmatched rows."""
        return self._join(df, "left")

    def matching(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the lookup table.

        The key range is pushed down to the scan, so a lookup of new IDs skips files that contain only old ones.
        """
        if "lowest_key" in self.measured:
            df = df.filter(
                col(self.keys[0]).between(
                    self.measured["lowest_key"], self.measured["highest_key"]
                )
            )
        return self._join(df, "inner")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup table (left anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(*self.keys)
        hot_hashes = _find_frequent_values(df, key_hash, share=0.25 / num_partitions)
        if not hot_hashes:
            return df.join(self.table.hint("merge"), self.keys, how)
        num_salts = when(
            key_hash.isin(hot_hashes), num_partitions * _SALTS_PER_PARTITION
        ).otherwise(1)
        # The salt is deterministic across task retries. Including the partition ID spreads out duplicate rows.
        salted = df.withColumn(
            _SALT, pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
        )
        replicated = self.table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, _SALT], how).drop(
            _SALT
        )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys with more rows than an average shuffle partition. Scans the key columns."""
    key_hash = xxhash64(*keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_frequent_values(df, key_hash, share=1 / num_partitions)
    return key_hash.isin(hot_hashes) if hot_hashes else lit(False)


def _find_frequent_values(df: DataFrame, value: Column, share: float) -> list[int]:
    """Find values that occur in more than ``share`` of the rows, using a fixed-size frequent-items sketch."""
    top_items, row_count = (
        df.select(value.alias("value"))
        .selectExpr(
            f"approx_top_k(value, {_MAX_SALTED_KEYS}, {_MAX_SALTED_KEYS * 10})",
            "count(*)",
        )
        .first()
    )
    return [item for item, count in top_items if count > max(1, row_count * share)]


def _estimate_row_size(schema: StructType) -> Column:
    """Estimate a row's broadcast size in bytes: 16 per field, plus the size of string, binary and vector values."""
    vector_cols = [
        field.name
        for field in schema
        if field.dataType.simpleString() in ("array<float>", "array<double>")
    ]
    nested_cols = [
        field.name
        for field in schema
        if not (isinstance(field.dataType, AtomicType) or field.name in vector_cols)
    ]
    if nested_cols:
        raise TypeError(
            f"A lookup table cannot have nested columns other than vectors: {nested_cols}"
        )
    varlen_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    sizes = [f"octet_length(`{name}`)" for name in varlen_cols] + [
        f"8L * array_size(`{name}`)" for name in vector_cols
    ]
    return expr(
        " + ".join([f"{16 * len(schema)}L", *(f"nvl({size}, 0)" for size in sizes)])
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
