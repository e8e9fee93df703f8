"""Data quality checks for raw sales lines and the impact of the corrections applied during curation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, trim, when

from decant.functions import products
from decant.functions.dates import month_start
from decant.functions.numbers import DECIMAL_PATTERN, nan_to_null, sum_or_zero
from decant.functions.text import ascii_upper
from decant.operators.lookup import has_hot_key
from decant.plans.branches import SALES_PIPELINE
from decant.plans.curated import (
    AMOUNT_TOLERANCE,
    curate_sales,
    dropped_sales,
    is_price_imputed,
)
from decant.session import map_concurrently
from decant.storage import Table, Warehouse

SALES_QUARANTINE = Table("curated", "coffee_sales_quarantine")
DISTINCT_SALES = Table("curated", "coffee_sales_distinct")

# Approximate maximum number of lines per deduplication task.
_LINES_PER_TASK = 250_000


def quarantine_sales(warehouse: Warehouse) -> DataFrame:
    """Overwrite the curated sales and quarantine tables, and return the quarantined lines.

    Every raw line ends up in exactly one of the two. Quarantined lines keep their raw columns, so they
    can be repaired and appended again.
    """
    raw = warehouse.read(SALES_PIPELINE.source.raw)
    outputs = {
        SALES_PIPELINE.curated: curate_sales(raw),
        SALES_QUARANTINE: dropped_sales(raw),
    }
    map_concurrently(
        warehouse.spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )
    return warehouse.read(SALES_QUARANTINE)


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate raw lines to undo repeated loads, recording each line's occurrence count in ``copies``.

    Most lines are unique, so map-side aggregation would hold a whole input split in memory without reducing the
    shuffle. Lines are therefore repartitioned first, with the partition count scaled to the row count. Only hot
    keys are aggregated map-side, to avoid skew. ``raw`` is scanned several times, so it should be cheap to read.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*raw.columns).agg(count("*").alias("copies"))

    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        math.ceil(raw.count() / _LINES_PER_TASK),
    )
    is_hot = has_hot_key(raw, raw.columns)
    return count_copies(
        raw.filter(~is_hot).repartition(num_partitions, *raw.columns)
    ).union(count_copies(raw.filter(is_hot)))


def audit_product_codes(raw: DataFrame) -> DataFrame:
    """Classify each product code in use by format and count its lines.

    The ``verdict`` is ``decodes`` (parses by position), ``hyphenated``, ``case_or_space`` (matches either
    format after trimming and uppercasing) or ``broken``.
    """
    type_pattern, roast_pattern = (
        f"[{''.join(codes)}]" for codes in (products.COFFEE_TYPES, products.ROAST_TYPES)
    )

    def is_compact(code: Column) -> Column:
        return code.rlike(rf"\A{type_pattern}{roast_pattern}{DECIMAL_PATTERN}\z")

    def is_hyphenated(code: Column) -> Column:
        return code.rlike(
            rf"\A{type_pattern}-{roast_pattern}-(?=[^-]*\z){DECIMAL_PATTERN}\z"
        )

    code = col("product_id")
    normalized_code = ascii_upper(trim(code))
    verdict = (
        when(is_compact(code), "decodes")
        .when(is_hyphenated(code), "hyphenated")
        .when(
            is_compact(normalized_code) | is_hyphenated(normalized_code),
            "case_or_space",
        )
        .otherwise("broken")
    )
    return (
        raw.filter(code.isNotNull())
        .groupBy(code)
        .agg(
            count("*").alias("line_count"),
            count_if(is_price_imputed()).alias("unpriced_lines"),
        )
        .select(code, verdict.alias("verdict"), "line_count", "unpriced_lines")
    )


def price_imputation_impact(raw: DataFrame) -> DataFrame:
    """Report imputed revenue, the fallback price and the average charged price by month and coffee type."""
    fallback_price = products.fallback_price(
        products.split_product_code(col("product_id")).type
    )
    is_imputed = col("price_imputed")
    return (
        curate_sales(
            raw, keep=[is_price_imputed(), fallback_price.alias("fallback_price")]
        )
        .groupBy(month_start(col("order_date")).alias("month"), "coffee_type")
        .agg(
            count("*").alias("line_count"),
            count_if(is_imputed).alias("imputed_lines"),
            sum_or_zero("sales").alias("total_sales"),
            sum_or_zero(when(is_imputed, col("sales"))).alias("imputed_sales"),
            F.max("fallback_price").alias("fallback_price"),
            avg(when(~is_imputed, col("unit_price"))).alias("avg_given_price"),
        )
    )


def find_stated_sales_mismatches(raw: DataFrame) -> DataFrame:
    """Return lines where the amount entered at the point of sale differs from the amount computed by curation."""
    difference = nan_to_null(F.abs(col("stated_sales") - col("sales")))
    return (
        curate_sales(
            raw,
            keep=["product_id", col("sales").alias("stated_sales"), is_price_imputed()],
        )
        .filter(isnotnull("stated_sales") & (difference > AMOUNT_TOLERANCE))
        .selectExpr(
            "order_id",
            "order_date",
            "product_id",
            "stated_sales",
            "sales AS computed_sales",
            "price_imputed",
        )
    )
