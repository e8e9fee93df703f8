"""Table and view definitions. They hold no data and are independent of any warehouse."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

LAYERS = {
    "raw": "Rows as they were delivered, in declared types",
    "curated": "Cleaned, decoded and validated rows",
    "business": "Reports and scores for analysts",
}


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that computes it, which must return a non-null integer."""

    column: str
    expression: str

    @classmethod
    def by_month(cls, column: str, date_column: str) -> "Partitioning":
        """Partition by the year and month (e.g. 202403) of a date or timestamp column."""
        return cls(column, f"year({date_column}) * 100 + month({date_column})")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, expr(self.expression))

    def gather(self, df: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but rebalance so a small partition is written as one file and a large one as many."""
        return self.assign(df).hint("rebalance", self.column)

    def values_in(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values. Collecting is safe, since the catalog must hold them all anyway."""
        return [
            value for (value,) in df.selectExpr(self.expression).distinct().collect()
        ]


@dataclass(frozen=True)
class Table:
    """A stored table, identified by its layer and name.

    ``trace`` declares lineage columns that record each row's source. Writers may populate them, but they are
    hidden from the table's catalog view. ``key`` is the merge key column.
    """

    layer: str
    name: str
    partitioning: Partitioning | None = field(default=None, compare=False)
    trace: str = field(default="", compare=False)
    key: str | None = field(default=None, compare=False)


@dataclass(frozen=True)
class View:
    """A query evaluated on each read. In ``query``, ``{source}`` is a placeholder for the source table."""

    layer: str
    name: str
    source: Table
    query: str
