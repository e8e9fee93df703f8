"""The business layer: the daily sales report and the churn risk list.

Each is defined once, as SQL expressions shared by the DataFrame function and the published view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from decant.functions.churn import LOW_RISK, RISK_RULES
from decant.functions.rules import classify_sql
from decant.plans.curated import CURATED_CLIENTS, CURATED_SALES
from decant.storage import View

REPORT_KEYS = ("order_date", "coffee_type")

# transaction_count counts line items, not orders, and avg_price is not weighted by quantity.
_SALES_MEASURES = (
    "sum(sales) AS total_sales",
    "count(*) AS transaction_count",
    "avg(unit_price) AS avg_price",
)

_RISK_COLUMNS = (
    "clientnum",
    "customer_age",
    "income_category",
    "total_trans_ct",
    "avg_utilization_ratio",
    f"{classify_sql(RISK_RULES, LOW_RISK)} AS churn_risk_level",
)

DAILY_SALES_REPORT = View(
    "business",
    "daily_sales_report",
    CURATED_SALES,
    f"SELECT {', '.join(REPORT_KEYS + _SALES_MEASURES)} FROM {{source}} GROUP BY ALL",
)
CUSTOMER_CHURN_RISK = View(
    "business",
    "customer_churn_risk",
    CURATED_CLIENTS,
    f"SELECT {', '.join(_RISK_COLUMNS)} FROM {{source}}",
)


def summarize_sales(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate curated sales by ``keys`` into total sales, line item count and average price."""
    return sales.groupBy(*keys).agg(*map(expr, _SALES_MEASURES))


def daily_sales_report(sales: DataFrame) -> DataFrame:
    """Apply :func:`summarize_sales` by day and coffee type. Days without line items are omitted."""
    return summarize_sales(sales, REPORT_KEYS)


def customer_churn_risk(clients: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assign a risk level to each client record, including churned clients. ``keep`` lists extra output columns."""
    return clients.selectExpr(*_RISK_COLUMNS, *keep)
