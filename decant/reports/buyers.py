"""Order-level and buyer-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    lower,
    unix_date,
    when,
)

from decant.functions.dates import month_number, month_start
from decant.functions.numbers import sum_or_zero
from decant.functions.products import product_key
from decant.functions.text import normalize_email, trim_to_null
from decant.operators.lookup import Lookup
from decant.operators.ordered import with_running_totals
from decant.plans.curated import curate_sales, is_price_imputed
from decant.session import materialize


def order_totals(raw: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order. ``is_consistent`` is true if its lines agree on date and buyer."""
    has_single_date = F.min("order_date") == F.max("order_date")
    has_single_buyer = F.min("customer_id").eqNullSafe(F.max("customer_id"))
    return (
        curate_sales(raw, keep=["quantity", is_price_imputed()])
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("customer_id").alias("customer_id"),
            count("*").alias("line_count"),
            count_if("price_imputed").alias("imputed_lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales").alias("total_sales"),
            (has_single_date & has_single_buyer).alias("is_consistent"),
        )
    )


def compute_rfm_scores(sales: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_quantiles`` on recency, frequency and monetary value (RFM).

    A score is the buyer's exact quantile among all buyers, and ties get the same score. Only the lower
    bound of each quantile is computed, which avoids sorting the buyers.
    """
    buyers = materialize(
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_id").alias("order_count"),
            F.round(sum_or_zero("sales"), 2).alias("total_sales"),
        )
    )
    rfm_measures = {
        "recency_score": unix_date("last_order_date").cast("double"),
        "frequency_score": col("order_count").cast("double"),
        "money_score": col("total_sales"),
    }
    values = buyers.withColumns(rfm_measures).unpivot(
        [], list(rfm_measures), "name", "value"
    )
    lower_bounds = (
        with_running_totals(
            values.groupBy("name", "value").count(), ["name"], "value", ["count"]
        )
        .groupBy(
            "name",
            expr(f"1 + {num_quantiles} * count_before DIV count_total").alias("score"),
        )
        .agg(F.min("value").alias("floor"))
        .collect()
    )
    scores = dict.fromkeys(rfm_measures, lit(1))
    for name, score, lower_bound in sorted(lower_bounds, key=lambda row: row.score):
        scores[name] = when(rfm_measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by the month of first purchase."""
    active_months = (
        sales.filter("customer_id IS NOT NULL")
        .select("customer_id", month_start(col("order_date")).alias("month"))
        .distinct()
    )
    months_since = month_number(col("month")) - month_number(col("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def build_buyer_directory(raw: DataFrame) -> DataFrame:
    """Return each buyer's name, email and country, which curation drops, with a variant count per attribute.

    The most frequent value is selected for each attribute, with ties broken by shortest length.
    """
    attributes = {
        "customer_name": trim_to_null(col("customer_name")),
        "email": normalize_email(col("email")),
        "country": lower(trim_to_null(col("country"))),
    }
    variants = (
        raw.filter("customer_id != ''")
        .withColumns(attributes)
        .unpivot("customer_id", list(attributes), "field", "value")
        .groupBy("customer_id", "field", "value")
        .agg(count("value").alias("lines"))
    )
    most_frequent_sql = "min_by(value, (-lines, length(value), value))"
    return variants.groupBy("customer_id").agg(
        *(
            expr(f"{most_frequent_sql} FILTER (WHERE field = '{name}') AS {name}")
            for name in attributes
        ),
        *(
            expr(f"count(value) FILTER (WHERE field = '{name}') AS {name}_variants")
            for name in attributes
        ),
    )


def match_returns_to_purchases(raw: DataFrame) -> DataFrame:
    """Match each return (negative quantity) to the buyer's latest purchase of the product as of that date.

    A null ``purchase_date`` indicates a refund with no known purchase. The window runs over daily
    aggregates, so the high-volume counter account costs no more in it than a customer who buys daily.
    """
    lines = curate_sales(
        raw,
        keep=[
            "product_id",
            "quantity",
            product_key(col("product_id")).alias("product"),
        ],
    )
    join_keys = ["customer_id", "product"]
    returns = lines.filter("quantity < 0").select(
        "order_id", "order_date", *join_keys, "product_id", "quantity", "sales"
    )
    transactions = lines.filter("quantity != 0").select(
        *join_keys, "order_date", "quantity"
    )
    daily_activity = (
        Lookup(returns.select(*join_keys).distinct(), join_keys)
        .matching(transactions)
        .groupBy(*join_keys, "order_date")
        .agg(
            expr("bool_or(quantity > 0) AS has_purchase"),
            expr("bool_or(quantity < 0) AS has_return"),
        )
    )
    window = Window.partitionBy(*join_keys).orderBy("order_date")
    latest_purchases = (
        daily_activity.withColumn(
            "purchase_date",
            F.max(when(col("has_purchase"), col("order_date"))).over(window),
        )
        .filter("has_return")
        .select(*join_keys, "order_date", "purchase_date")
    )
    return (
        Lookup(latest_purchases, [*join_keys, "order_date"])
        .attach(returns)
        .select(
            *returns.columns,
            "purchase_date",
            datediff("order_date", "purchase_date").alias("days_held"),
        )
        .drop("product")
    )
