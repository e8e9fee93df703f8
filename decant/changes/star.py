"""Curated sales as a star schema for BI tools: a fact table with product and buyer dimensions."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from decant.changes.feeds import ORDER_CHANGES
from decant.changes.merging import journal_increment
from decant.functions import products
from decant.functions.numbers import try_number
from decant.operators.lookup import Lookup
from decant.operators.ordered import with_running_totals
from decant.plans.curated import curate_sales
from decant.session import (
    map_concurrently,
    materialize,
    create_small_dataframe,
    temporary_checkpoints,
)
from decant.storage import Table, Warehouse

UNKNOWN_KEY = 0


class Dimension(NamedTuple):
    """A dimension table with a natural key (``member``), a surrogate ``key`` and derived ``attributes``."""

    table: Table
    member: str
    key: str
    attributes: Callable[[], dict[str, Column]] = dict


def _product_attributes() -> dict[str, Column]:
    code = products.split_product_code(col("product_id"))
    return {
        "coffee_type": products.coffee_type(code.type),
        "roast_type": products.roast_type(code.roast),
        "size": try_number(code.size),
    }


BUYERS = Dimension(Table("business", "dim_buyer"), "customer_id", "buyer_key")
PRODUCTS = Dimension(
    Table("business", "dim_product"), "product_id", "product_key", _product_attributes
)
FACTS = Table("business", "fact_sales", key="order_id")

_DIMENSIONS = (BUYERS, PRODUCTS)
_FEED = ORDER_CHANGES._replace(journal=Table("raw", "fact_sales_journal"))


class ReferentialIntegrityError(ValueError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


class SalesStar:
    """Maintains the sales fact table and its two dimensions in a warehouse.

    Each load assigns consecutive surrogate keys to new members in code point order. Members are never re-keyed
    or deleted, and key 0 represents null. Dimensions are written before the facts that reference them, so an
    interrupted load leaves no orphaned facts and can be retried.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def load(self, raw_df: DataFrame) -> None:
        """Rebuild the fact table from the raw lines, reapplying any corrections in the journal."""
        with temporary_checkpoints(self._warehouse.spark):
            self._warehouse.replace(
                FACTS, self._as_facts(_FEED.applied_to(self._warehouse, raw_df))
            )

    def apply(self, batch_df: DataFrame, load_id: str | None = None) -> None:
        """Merge a batch from the sales feed, replacing all facts for each corrected order."""
        with temporary_checkpoints(self._warehouse.spark):
            order_keys_df, lines_df = journal_increment(
                self._warehouse, _FEED, batch_df, load_id
            )
            self._warehouse.merge(
                FACTS, order_keys_df, self._as_facts(materialize(lines_df))
            )

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` unless every fact matches exactly one row in each dimension."""

        def check_dimension(dimension: Dimension) -> None:
            fact_keys_df = self._warehouse.read(FACTS).select(
                dimension.key, lit(0).alias("members")
            )
            dim_keys_df = self._warehouse.read(dimension.table).select(
                dimension.key, lit(1)
            )
            counts_df = (
                fact_keys_df.union(dim_keys_df)
                .groupBy(dimension.key)
                .agg(F.sum("members").alias("members"))
            )
            if violation := counts_df.filter("members != 1").first():
                raise ReferentialIntegrityError(
                    f"{dimension.key} {violation[0]} has {violation.members} members."
                )

        map_concurrently(self._warehouse.spark, check_dimension, _DIMENSIONS)

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions."""
        facts_df = self._warehouse.read(FACTS)
        dim_columns = []
        for dimension in _DIMENSIONS:
            dim_df = self._warehouse.read(dimension.table)
            facts_df = Lookup(dim_df, [dimension.key]).attach(facts_df)
            dim_columns += dim_df.columns
        return facts_df.select(
            "order_id", "order_date", *dim_columns, "unit_price", "sales"
        )

    def _as_facts(self, raw_df: DataFrame) -> DataFrame:
        facts_df = lines_df = curate_sales(raw_df, keep=["product_id"])
        for key_lookup in map_concurrently(
            self._warehouse.spark, partial(self._extended, lines_df), _DIMENSIONS
        ):
            facts_df = key_lookup.attach(facts_df)
        foreign_keys = (
            coalesce(dimension.key, lit(UNKNOWN_KEY)).alias(dimension.key)
            for dimension in _DIMENSIONS
        )
        return facts_df.select(
            "order_id", "order_date", *foreign_keys, "unit_price", "sales"
        )

    def _extended(self, lines_df: DataFrame, dimension: Dimension) -> Lookup:
        """Insert new members from ``lines_df`` into a dimension, and return a lookup of all its surrogate keys."""
        warehouse, (table, natural_key, surrogate_key, attributes) = (
            self._warehouse,
            dimension,
        )
        unknown_df = create_small_dataframe(
            warehouse.spark,
            [(UNKNOWN_KEY, None)],
            f"{surrogate_key} bigint, {natural_key} string",
        )
        warehouse.append(table, unknown_df.withColumns(attributes()), load="unknown")
        existing_df = warehouse.read(table)
        new_df = (
            lines_df.filter(isnotnull(natural_key))
            .select(natural_key)
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        counts_df = new_df.selectExpr("*", "0 AS everything", "1L AS members")
        new_key = (
            existing_df.agg(F.max(surrogate_key)).first()[0] + 1 + col("members_before")
        )
        keyed_df = with_running_totals(
            counts_df, ["everything"], natural_key, ["members"]
        ).select(new_key.alias(surrogate_key), natural_key)
        warehouse.append(table, keyed_df.withColumns(attributes()))
        return Lookup(
            warehouse.read(table).select(natural_key, surrogate_key), [natural_key]
        )
