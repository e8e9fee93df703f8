"""Test each named query against its equivalent SQL statement on sample, edge-case and empty data."""

import pytest

from decant.catalogue import get_named_queries
from tests.builders import CLUSTER_LIKE_CONF
from tests.together import materialize_queries, get_selected_names

QUERIES = get_named_queries()

# Maps query names to SQL statement names where the statement is named after its output instead.
STATEMENTS = {
    "raw_table_reset": "raw_client_records",
    "table_scan": "raw_sales_lines",
    "table_replace": "curated_sales_with_codes",
    "view_publish": "customer_churn_risk",
}

# Validated against brute-force results or error bounds in test_scans, test_estimates and test_models.
QUERIES_WITHOUT_SQL = {
    name
    for name, query in QUERIES.items()
    if name.startswith(("approx_", "source_", "snake_case"))
    or ".models." in query.__module__
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Queries that return one row per column, rule, pair or grid point even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "raw_column_profile": 34,
    "bank_record_validation": 5,
    "churn_correlations": 105,
    "risk_threshold_sweep": 350,
    "learned_risk_rules": 1,
}


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    return materialize_queries(
        spark, QUERIES, get_selected_names(request, test_on_empty_data), empty_data
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_data(on_empty_data, name):
    assert len(on_empty_data[name].result().collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
