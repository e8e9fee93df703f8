"""Churn flag and rule-based churn risk levels for bank clients."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from decant.functions.rules import classify, flag_not_equal

# Expected status values for a client record.
STATUS_RETAINED = "Existing Customer"
STATUS_CHURNED = "Attrited Customer"

# Risk levels from highest to lowest, and the rules for high and medium risk. The first match wins.
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"
RISK_LEVELS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)
RISK_RULES = (
    ("avg_utilization_ratio < 0.1D AND months_inactive_12_mon > 2", HIGH_RISK),
    ("avg_utilization_ratio < 0.2D", MEDIUM_RISK),
)

# Placeholder risk level for a client whose record is missing or deleted.
ABSENT = "Absent"


def is_churned() -> Column:
    """Return 0 if a raw record's status is exactly ``STATUS_RETAINED``, otherwise 1 (including for null)."""
    return flag_not_equal(col("attrition_flag"), STATUS_RETAINED)


def risk_level() -> Column:
    """Classify churn risk by card utilization and inactivity. Null and NaN fail every threshold."""
    return classify(RISK_RULES, LOW_RISK)


def risk_level_after_change() -> Column:
    """Return the client's risk level after a change feed row is applied, or ``ABSENT`` for a delete."""
    return when(col("is_deleted"), ABSENT).otherwise(risk_level())
