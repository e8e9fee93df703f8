"""Curated layer: sales lines with decoded product attributes and prices, and client records with a churn flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from decant.functions import products
from decant.functions.churn import is_churned
from decant.functions.numbers import nan_to_null, try_number
from decant.operators.columns import filter_not_null
from decant.schemas import FILE_LINEAGE
from decant.storage import Table

# The lineage columns identify whether a row came from a file or a feed.
CURATED_SALES = Table(
    "curated",
    "coffee_sales",
    trace=f"{FILE_LINEAGE}, line_id bigint, sent_at timestamp_ntz",
    key="order_id",
)
CURATED_CLIENTS = Table(
    "curated",
    "bank_customers",
    trace=f"{FILE_LINEAGE}, changed_at timestamp_ntz",
    key="clientnum",
)

# Required columns: a sales line is dropped if either is null.
SALES_KEYS = ("order_id", "order_date")

# The raw columns that curation reads.
SALES_INPUT_COLUMNS = (
    *SALES_KEYS,
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
)

# Maximum absolute difference at which two amounts are considered equal.
AMOUNT_TOLERANCE = 0.005


def curate_sales(
    raw: DataFrame,
    layout: products.CodeLayout = "positional",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Decode and price the sales lines that have an order ID and date. Duplicates are preserved.

    Type, roast, size and amount are derived from the product code, price and quantity; the values entered
    at the point of sale are ignored. ``keep`` lists additional raw columns or expressions to select.
    """
    segments = products.split_product_code(col("product_id"), layout)
    price = products.unit_price(col("unit_price"), segments.type)
    return filter_not_null(raw, SALES_KEYS).select(
        "order_id",
        "order_date",
        "customer_id",
        products.coffee_type(segments.type).alias("coffee_type"),
        products.roast_type(segments.roast).alias("roast_type"),
        try_number(segments.size).alias("size"),
        price.alias("unit_price"),
        products.line_amount(price, col("quantity")).alias("sales"),
        *keep,
    )


def curate_traced_sales(
    raw: DataFrame, layout: products.CodeLayout = "positional"
) -> DataFrame:
    """Apply :func:`curate_sales`, preserving any lineage columns in the input."""
    lineage_columns = [
        name
        for name in raw.columns
        if name in ("file_id", "record_key", "line_id", "sent_at")
    ]
    return curate_sales(raw, layout, keep=lineage_columns)


def is_price_imputed() -> Column:
    """Flag raw lines with a null or NaN price, for which curation imputes the fallback price."""
    return nan_to_null(col("unit_price")).isNull().alias("price_imputed")


def drop_reason() -> Column:
    """Return the reason curation drops a raw line, or null if the line is kept."""
    is_id_null, is_date_null = map(isnull, SALES_KEYS)
    return (
        when(is_id_null & is_date_null, "no_id_and_no_date")
        .when(is_id_null, "no_order_id")
        .when(is_date_null, "no_order_date")
    )


def dropped_sales(raw: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`curate_sales` drops, with a ``reason`` column."""
    is_id_null, is_date_null = map(isnull, SALES_KEYS)
    return raw.filter(is_id_null | is_date_null).withColumn("reason", drop_reason())


def curate_clients(raw: DataFrame) -> DataFrame:
    """Return all client records with ``attrition_flag`` replaced by ``is_churned`` in the same position."""
    return raw.withColumn("attrition_flag", is_churned()).withColumnRenamed(
        "attrition_flag", "is_churned"
    )
