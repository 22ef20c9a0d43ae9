"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from riskmart import catalog
from tests.support import assert_same_rows, get_expected_rows

QUERIES = catalog.queries()
EXACT_QUERIES = [name for name in QUERIES if catalog.load_reference_sql(name)]

SKEW_SENSITIVE_QUERIES = [
    "anomalous_payments",
    "approx_similar_clients",
    "check_foreign_key",
    "circular_flow_groups",
    "credit_application_features",
    "inactive_client_payments",
    "key_match_counts",
    "linked_client_groups",
    "load_fact_transactions",
    "money_trail",
    "split_payment_alerts",
    "top_anomaly_clients",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward, name):
    expected = get_expected_rows(awkward.folder, name)
    assert expected, "the export should give this query something to find"
    assert_same_rows(QUERIES[name](spark, awkward.folder), expected)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, samples, no_broadcast, name
):
    export_dir = str(samples / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, export_dir), get_expected_rows(export_dir, name)
    )
