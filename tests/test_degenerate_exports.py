"""Test every query against an empty export and a single-payment export."""

import pytest

from riskmart import catalog
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    get_expected_rows,
    make_payment,
)

EXPORTS = {
    "empty": {},
    "one payment": {
        "bank_clients": [make_client(1)],
        "bank_accounts": [account(1, 1)],
        "bank_transactions": [
            make_payment(1, 1, "2024-05-01", 5, description="Аренда склада")
        ],
    },
}


@pytest.mark.parametrize("export", EXPORTS)
@pytest.mark.parametrize("name", catalog.queries())
def test_query_handles_degenerate_export(spark, make_bank, name, export):
    export_dir = make_bank(**EXPORTS[export]).folder
    result_df = catalog.queries()[name](spark, export_dir)
    if catalog.load_reference_sql(name):
        assert_same_rows(result_df, get_expected_rows(export_dir, name))
    else:
        assert (
            len(result_df.collect())
            <= len(EXPORTS[export].get("bank_accounts", [])) * 3
        )
