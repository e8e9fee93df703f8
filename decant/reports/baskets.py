"""Market basket analysis: products that are bought together.

Regular orders are aggregated into distinct baskets with counts before pairs are generated.
Very large orders, such as a counter's running tab, are never collected into baskets. Most of their
pairs occur in no other order and cannot qualify, so they are matched against candidate pairs instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, sort_array, when

from decant.functions.numbers import sum_or_zero
from decant.functions.products import product_key
from decant.operators.lookup import Lookup
from decant.session import materialize, materialize_with_metrics

_PAIR_COLUMNS = ("product_a", "product_b")

# Number of salt buckets used to spread one large order's pairs across tasks.
_NUM_BUCKETS = 32


def products_bought_together(
    raw: DataFrame, large_order_threshold: int = 500
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift``.

    ``large_order_threshold`` is a line count that only selects the counting strategy; the result is always exact.
    """
    lines = (
        raw.filter("order_date IS NOT NULL")
        .select("order_id", product_key(col("product_id")).alias("product"))
        .filter("order_id != '' AND product != ''")
    )
    order_sizes = lines.groupBy("order_id").count()
    large_orders = Lookup(
        order_sizes.filter(col("count") > large_order_threshold).drop("count"),
        ["order_id"],
    )
    baskets, metrics = materialize_with_metrics(
        _build_baskets(large_orders.others(lines)), orders=sum_or_zero("orders")
    )

    product_counts = baskets.select(explode("basket").alias("product"), "orders")
    pairs = _sum_orders(_explode_basket_pairs(baskets), *_PAIR_COLUMNS)
    if large_orders.row_count:
        large_order_items = materialize(large_orders.matching(lines).distinct())
        product_counts = product_counts.unionByName(
            large_order_items.selectExpr("product", "1L AS orders")
        )
        pairs = _sum_orders(
            pairs.unionByName(_pairs_in_large_orders(large_order_items, pairs)),
            *_PAIR_COLUMNS,
        )
    product_counts = _sum_orders(product_counts, "product")

    total_orders = float(metrics["orders"] + large_orders.row_count)
    lift = (
        col("orders")
        * total_orders
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return (
        pairs.filter("orders >= 2")
        .join(product_counts.toDF("product_a", "orders_a"), "product_a")
        .join(product_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            *_PAIR_COLUMNS,
            col("orders").alias("pair_orders"),
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def _sum_orders(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("orders").alias("orders"))


def _build_baskets(lines: DataFrame) -> DataFrame:
    """Return each distinct basket as a sorted product array, with its number of ``orders``."""
    order_baskets = lines.groupBy("order_id").agg(
        sort_array(collect_set("product")).alias("basket")
    )
    return order_baskets.groupBy("basket").agg(count("*").alias("orders"))


def _explode_basket_pairs(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr(
        "basket", "posexplode(basket) AS (place, product_a)", "orders"
    ).selectExpr(
        "product_a",
        "explode(slice(basket, place + 2, size(basket))) AS product_b",
        "orders",
    )


def _pairs_in_large_orders(items: DataFrame, regular_pairs: DataFrame) -> DataFrame:
    """Return one row per large order and product pair, limited to pairs that may also occur in another order."""
    products = items.groupBy("product").agg(
        when(count("*") == 1, F.max("order_id")).alias("only_order")
    )

    # Products that each appear in several large orders can co-occur twice without being in any regular order.
    recurring = Lookup(
        products.filter("only_order IS NULL").select("product"), ["product"]
    ).matching(items)
    left = recurring.selectExpr(
        "order_id",
        "product AS product_a",
        f"pmod(hash(product), {_NUM_BUCKETS}) AS stripe",
    )
    right = recurring.selectExpr(
        "order_id",
        "product AS product_b",
        f"explode(sequence(0, {_NUM_BUCKETS - 1})) AS stripe",
    )
    recurring_pairs = left.join(right.hint("merge"), ["order_id", "stripe"]).filter(
        "product_a < product_b"
    )

    # Any other pair occurs in at most one large order, so it qualifies only if a regular order also contains it.
    matched = (
        regular_pairs.join(products.toDF("product_a", "order_a"), "product_a")
        .join(products.toDF("product_b", "order_b"), "product_b")
        .selectExpr(
            *_PAIR_COLUMNS,
            "nvl(order_a, order_b) AS order_id",
            "nvl2(order_a, product_b, product_a) AS product",
        )
        .join(items, ["order_id", "product"], "left_semi")
    )
    return (
        recurring_pairs.select(*_PAIR_COLUMNS)
        .union(matched.select(*_PAIR_COLUMNS))
        .selectExpr("*", "1L AS orders")
    )
