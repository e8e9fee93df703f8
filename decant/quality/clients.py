"""Data quality checks for raw client records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline, size

from decant.functions.churn import STATUS_CHURNED, STATUS_RETAINED
from decant.operators.lookup import Lookup
from decant.session import map_concurrently
from decant.storage import Table, Warehouse

VALID_CLIENTS = Table("curated", "bank_records_valid")
CLIENT_QUARANTINE = Table("curated", "bank_records_quarantine")

# Preconditions for the churn flag and risk level. A rule that evaluates to null counts as a failure.
VALIDATION_RULES = {
    "clientnum_present": "clientnum IS NOT NULL",
    "clientnum_unique": "record_count IS NULL",
    "status_known": f"attrition_flag IN ('{STATUS_RETAINED}', '{STATUS_CHURNED}')",
    "utilization_in_range": "avg_utilization_ratio BETWEEN 0 AND 1",
    "inactivity_in_range": "months_inactive_12_mon BETWEEN 0 AND 12",
}


def find_key_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the record count, distinct version count and conflicting columns for each duplicate ``clientnum``.

    Full rows are shuffled only for duplicate keys.
    """

    def build_conflict_sql(name: str) -> str:
        return f"if(min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"

    differing_columns = expr(
        f"concat_ws(',', {', '.join(map(build_conflict_sql, raw_df.columns))})"
    )
    return (
        _build_duplicate_key_lookup(raw_df)
        .matching(raw_df)
        .distinct()
        .groupBy("clientnum", "record_count")
        .agg(
            count("*").alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
    )


def with_failed_rules(raw_df: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column listing the :data:`VALIDATION_RULES` that each record fails."""
    checks_sql = ", ".join(
        f"if({condition}, NULL, '{rule}')"
        for rule, condition in VALIDATION_RULES.items()
    )
    failed_rules_sql = f"array_compact(array({checks_sql})) AS failed_rules"
    return (
        _build_duplicate_key_lookup(raw_df)
        .attach(raw_df)
        .selectExpr(*raw_df.columns, failed_rules_sql)
    )


def validate_records(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Write valid and quarantined records to separate tables and return failure counts per rule."""
    checked_df = with_failed_rules(raw_df)
    is_valid = size("failed_rules") == 0
    outputs = {
        VALID_CLIENTS: checked_df.filter(is_valid).drop("failed_rules"),
        CLIENT_QUARANTINE: checked_df.filter(~is_valid),
    }
    valid_df, quarantined_df = map_concurrently(
        warehouse.spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )

    def build_rule_metrics(rule: str) -> Column:
        return expr(
            f"struct('{rule}' AS rule, count(*) AS record_count, "
            f"count_if(array_contains(failed_rules, '{rule}')) AS failed_count, "
            f"count_if(failed_rules = array('{rule}')) AS only_failure_count)"
        )

    combined_df = quarantined_df.unionByName(valid_df, allowMissingColumns=True)
    return combined_df.agg(
        array(*map(build_rule_metrics, VALIDATION_RULES)).alias("tallies")
    ).select(inline("tallies"))


def _build_duplicate_key_lookup(raw_df: DataFrame) -> Lookup:
    counts_df = (
        raw_df.filter("clientnum IS NOT NULL")
        .groupBy("clientnum")
        .agg(count("*").alias("record_count"))
    )
    return Lookup(counts_df.filter("record_count > 1"), ["clientnum"])
