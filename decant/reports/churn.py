"""Bank churn analysis and evaluation of the fixed risk rules. All reports take curated client records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    least,
    lit,
    product,
    rint,
    try_divide,
    when,
)

from decant.functions.churn import HIGH_RISK, RISK_LEVELS, risk_level
from decant.functions.numbers import finite_or_null
from decant.functions.text import category_label
from decant.operators.ordered import with_running_totals, top_n_per_key
from decant.schemas import CLIENT_CATEGORIES, CLIENT_MEASURES


def churn_counts() -> list[Column]:
    """Return the ``record_count`` and ``churned_count`` aggregate expressions."""
    return [
        count("*").alias("record_count"),
        F.sum("is_churned").alias("churned_count"),
    ]


def unpivot_measures(clients: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot numeric measures to one row per record and measure: ``is_churned``, ``measure`` and ``value``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in CLIENT_MEASURES)
    return clients.selectExpr(
        *id_columns,
        "is_churned",
        f"stack({len(CLIENT_MEASURES)}, {stack_args}) AS (measure, value)",
    )


def summarize_by_segment(clients: DataFrame) -> DataFrame:
    """Summarize churn, high-risk counts and mean utilization by segment for each demographic or card column."""
    flagged = clients.withColumns(
        {
            "is_high_risk": risk_level() == HIGH_RISK,
            "utilization": finite_or_null(col("avg_utilization_ratio")),
        }
    )
    return (
        flagged.unpivot(
            ["is_churned", "is_high_risk", "utilization"],
            CLIENT_CATEGORIES,
            "dimension",
            "written",
        )
        .groupBy("dimension", category_label(col("written")).alias("segment"))
        .agg(
            *churn_counts(),
            count_if("is_high_risk").alias("high_risk_count"),
            avg("is_churned").alias("churn_rate"),
            avg("utilization").alias("avg_utilization"),
        )
    )


def summarize_by_decile(clients: DataFrame) -> DataFrame:
    """Compute the churn rate by exact decile for each numeric measure. Equal values share a decile."""
    counts = (
        unpivot_measures(clients)
        .filter(finite_or_null(col("value")).isNotNull())
        .groupBy("measure", "value")
        .agg(*churn_counts())
    )
    return (
        with_running_totals(counts, ["measure"], "value", ["record_count"])
        .groupBy(
            "measure",
            expr("int(1 + 10 * record_count_before DIV record_count_total)").alias(
                "decile"
            ),
        )
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("record_count").alias("record_count"),
            F.sum("churned_count").alias("churned_count"),
        )
        .withColumn("churn_rate", col("churned_count") / col("record_count"))
    )


def tier_accuracy(clients: DataFrame) -> DataFrame:
    """Compute each risk level's churn count and rate, share of total churn, and lift over the overall rate."""
    level_structs = (
        f"struct('{level}' AS churn_risk_level, count_if(level = '{level}') AS record_count, "
        f"count_if(level = '{level}' AND is_churned = 1) AS churned_count)"
        for level in RISK_LEVELS
    )
    churn_rate = col("churned_count") / col("record_count")
    return (
        clients.withColumn("level", risk_level())
        .selectExpr(
            f"array({', '.join(level_structs)}) AS levels",
            "sum(is_churned) AS churned",
            "avg(is_churned) AS rate",
        )
        .select(inline("levels"), "churned", "rate")
        .filter("record_count > 0")
        .withColumns(
            {
                "churn_rate": churn_rate,
                "share_of_churn": try_divide("churned_count", "churned"),
                "lift": try_divide(churn_rate, "rate"),
            }
        )
        .drop("churned", "rate")
    )


def estimate_survival(clients: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over months on book for each risk level.

    Clients who have not churned are right-censored at their observed tenure. Records with missing or negative
    tenure are excluded from the curve and counted in a separate row per level, with null months and survival.
    """
    tenure = col("months_on_book")
    window = Window.partitionBy("churn_risk_level", tenure.isNull())
    retention_rate = 1 - col("churned_count") / col("at_risk_count")
    return (
        clients.groupBy(
            risk_level().alias("churn_risk_level"),
            when(tenure >= 0, tenure).alias("months_on_book"),
        )
        .agg(*churn_counts())
        .withColumn(
            "at_risk_count", F.sum("record_count").over(window.orderBy(tenure.desc()))
        )
        .withColumn(
            "survival",
            when(
                tenure.isNotNull(), product(retention_rate).over(window.orderBy(tenure))
            ),
        )
        .select(
            "churn_risk_level",
            "months_on_book",
            "at_risk_count",
            "churned_count",
            "survival",
        )
    )


def threshold_sweep(
    clients: DataFrame, max_percent: int = 50, max_months: int = 6
) -> DataFrame:
    """Evaluate the churn rule "utilization < x% and inactive months > y" over a grid of thresholds.

    Each record is counted once, at the strictest thresholds that flag it. Cumulative sums along both axes
    then give the counts for all looser thresholds. Overflow bins hold the records that no threshold flags.
    """
    utilization = col("avg_utilization_ratio")
    overflow_percent = max_percent + 1
    overflow_months = -1
    rounded_percent = rint(utilization * 100)
    percent_bin = when(utilization < rounded_percent / 100, rounded_percent).otherwise(
        rounded_percent + 1
    )
    counts = clients.select(
        greatest(least(percent_bin, lit(overflow_percent)), lit(1))
        .cast("int")
        .alias("utilization_percent"),
        expr(
            f"int(least(greatest(months_inactive_12_mon, 0) - 1, {max_months})) AS inactive_months"
        ),
        lit(1).alias("flagged_count"),
        col("is_churned").alias("hit_count"),
    )
    grid = clients.sparkSession.range(
        1, overflow_percent + 1, numPartitions=1
    ).selectExpr(
        "int(id)", f"explode(sequence({overflow_months}, {max_months}))", "0", "0"
    )
    months_window = Window.partitionBy("inactive_months")
    percent_window = Window.partitionBy("utilization_percent")
    cells = (
        counts.union(grid)
        .groupBy("utilization_percent", "inactive_months")
        .agg(*(F.sum(name).alias(name) for name in ("flagged_count", "hit_count")))
        .withColumn("churned", col("hit_count"))
    )
    for window, ordering in (
        (months_window, asc("utilization_percent")),
        (percent_window, desc("inactive_months")),
    ):
        running_totals = {
            name: F.sum(name).over(window.orderBy(ordering))
            for name in ("flagged_count", "hit_count")
        }
        cells = cells.withColumns(
            {**running_totals, "churned": F.sum("churned").over(window)}
        )
    return cells.filter(
        f"utilization_percent < {overflow_percent} AND inactive_months > {overflow_months}"
    ).selectExpr(
        "* EXCEPT (churned)",
        "try_divide(hit_count, flagged_count) AS precision_score",
        "try_divide(hit_count, churned) AS recall_score",
        "try_divide(2 * hit_count, flagged_count + churned) AS f1_score",
    )


def build_retention_call_list(clients: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top-spending high-risk clients who have not churned per card category, deduplicated by client."""
    at_risk = clients.filter(
        expr("clientnum IS NOT NULL AND is_churned = 0") & (risk_level() == HIGH_RISK)
    ).select(
        category_label(col("card_category")).alias("card_category"),
        "clientnum",
        "total_trans_amt",
    )
    spend_desc = desc_nulls_last("total_trans_amt")
    deduplicated = top_n_per_key(
        at_risk, ["clientnum"], [spend_desc, asc("card_category")], 1
    )
    ranked = top_n_per_key(
        deduplicated, ["card_category"], [spend_desc, asc("clientnum")], top_n
    )
    return ranked.select("card_category", "rank", "clientnum", "total_trans_amt")
