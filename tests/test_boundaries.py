"""Boundary tests for business rules, with hand-calculated expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from riskmart import catalog
from riskmart.monitoring.cases import CaseStore
from riskmart.monitoring.queries import monitoring_cases
from tests.support import (
    account,
    make_client,
    make_payment,
    make_tax_number,
    collect_tuples,
)

NOON = datetime(2024, 3, 9, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
FEBRUARY, MARCH = ({"extracted_at": datetime(2025, month, 1)} for month in (2, 3))


@pytest.fixture
def run(spark, make_bank):
    """Return a function that runs a query on given tables, with clients 1-5 owning accounts 1-5."""

    def run_query(query_name, *columns, **tables):
        ids = range(1, 6)
        bank = make_bank(
            bank_clients=[make_client(n) for n in ids],
            bank_accounts=[account(n, n) for n in ids],
            **tables,
        )
        return collect_tuples(
            catalog.queries()[query_name](spark, bank.folder), *columns
        )

    return run_query


def make_outgoing_payment(transaction_id, payer, timestamp, amount, payee=99):
    counterparty = make_tax_number(payee)
    return make_payment(
        transaction_id,
        payer,
        timestamp,
        amount,
        "OUTCOME",
        counterparty_inn=counterparty,
    )


def test_pass_through_requires_95_to_100_percent_within_24_hours_after_latest_receipt(
    run,
):
    window_end = NOON + timedelta(hours=24)
    payments = [
        make_payment(1, 1, NOON, 500),
        make_payment(2, 1, NOON, 100),
        make_outgoing_payment(3, 1, NOON, 100),
        make_outgoing_payment(4, 1, NOON + ONE_MICROSECOND, 100),
        make_outgoing_payment(5, 1, NOON + ONE_MICROSECOND, "100.01"),
        make_outgoing_payment(6, 1, NOON + ONE_MICROSECOND, 500),
        make_outgoing_payment(7, 1, window_end, 95),
        make_outgoing_payment(8, 1, window_end, "94.99"),
        make_outgoing_payment(9, 1, window_end + ONE_MICROSECOND, 100),
    ]
    actual = run(
        "pass_through_payments", "outcome_id", "income_id", bank_transactions=payments
    )
    assert actual == [(4, 2), (7, 2)]


def test_split_alert_requires_three_payments_reaching_threshold_within_72_hours(run):
    window_end = NOON + timedelta(hours=72)
    splits = {
        1: [(NOON, "333333.33"), (window_end, "333333.33"), (window_end, "333333.34")],
        2: [(NOON, "333333.33"), (window_end, "333333.33"), (window_end, "333333.33")],
        3: [
            (NOON - ONE_MICROSECOND, 400000),
            (window_end, 400000),
            (window_end, 400000),
        ],
        4: [(NOON, 1000000), (window_end, 600000), (window_end, 600000)],
    }
    payments = [
        make_outgoing_payment(10 * payer + n, payer, *part)
        for payer in splits
        for n, part in enumerate(splits[payer])
    ]
    columns = ("transaction_id", "window_count", "window_amount")
    actual = run("split_payment_alerts", *columns, bank_transactions=payments)
    assert actual == [(11, 3, 1000000), (12, 3, 1000000)]


def test_double_booking_requires_duplicate_within_300_seconds(run):
    max_gap = timedelta(seconds=300)
    times = [NOON, NOON, NOON + max_gap, NOON + 2 * max_gap + ONE_MICROSECOND]
    duplicates = [make_payment(n, 1, time, 7) for n, time in enumerate(times, start=1)]
    payments = [*duplicates, duplicates[3], make_payment(5, 1, NOON, 7, description="")]
    columns = ("transaction_id", "previous_id")
    actual = run("double_booked_payments", *columns, bank_transactions=payments)
    assert actual == [(2, 1), (3, 2)]


def test_money_trail_starts_above_ten_times_mean_and_follows_only_later_transfers(run):
    payments = [
        # Client 1's transfer is eleven times its mean, and client 5's exactly ten times.
        *(make_payment(100 + n, 1, NOON, 0) for n in range(10)),
        *(make_payment(200 + n, 5, NOON, 0) for n in range(9)),
        make_outgoing_payment(1, 1, NOON, 110, payee=2),
        make_outgoing_payment(2, 5, NOON, 100, payee=4),
        make_outgoing_payment(3, 2, NOON, 1, payee=4),
        make_outgoing_payment(5, 2, NOON + ONE_MICROSECOND, 1, payee=3),
        make_outgoing_payment(4, 2, NOON + ONE_MICROSECOND, 1, payee=3),
        make_outgoing_payment(6, 3, NOON + 2 * ONE_MICROSECOND, 1, payee=1),
    ]
    actual = run(
        "money_trail", "client_id", "transaction_id", bank_transactions=payments
    )
    assert actual == [(1, 6), (2, 1), (3, 4)]


def test_fact_is_stale_only_if_latest_version_changes_stored_values(run):
    versions = [
        make_payment(1, 1, NOON, 6) | FEBRUARY,
        make_payment(1, 1, NOON, 5) | MARCH,
        make_payment(
            2, 1, NOON + timedelta(hours=12) - ONE_MICROSECOND, 5, currency="USD"
        )
        | MARCH,
        make_payment(3, 1, NOON + timedelta(hours=12), "5.01") | MARCH,
        make_payment(4, 1, NOON, 5, description="") | FEBRUARY,
    ]
    assert run(
        "stale_fact_audit",
        *("transaction_id", "changed_columns", "current_amount"),
        bank_transactions=[make_payment(n, 1, NOON, 5) for n in range(1, 5)],
        transaction_extracts=versions,
    ) == [(3, "amount,transaction_date", Decimal("5.01")), (4, "description", 5)]


def test_refresh_reports_new_clients_and_changed_labels_but_not_changed_totals(run):
    new_payments = [
        make_payment(5, 1, "2024-02-02", "0.01"),
        make_payment(6, 2, "2024-03-01", 5),
        make_payment(7, 3, NOON, 1),
    ]
    assert run(
        "mart_refresh_changes",
        *("client_id_nk", "change_kind", "old_label", "new_label"),
        bank_transactions=[
            make_payment(10 * n + month, n, datetime(2024, month, 1), 5)
            for n in (1, 2)
            for month in (1, 2)
        ],
        client_extracts=[make_client(6) | FEBRUARY],
        transaction_extracts=[row | FEBRUARY for row in new_payments],
    ) == [
        (1, "CHANGED", "STABLE", "GROWTH"),
        (3, "CHANGED", None, "NEW"),
        (6, "ADDED", None, None),
    ]


def test_type_bounds_check_counts_code_points_and_rounds_before_comparing(run):
    values = [
        {"currency": "\N{GRINNING FACE}" * 3, "amount": "-009999999999999999.994"},
        {"currency": "RUB "},
        {"amount": "9999999999999999.995"},
        {"amount": "5."},
    ]
    staged_rows = [{"row_id": n} | row for n, row in enumerate(values)]
    actual = run(
        "check_type_bounds", "row_id", "problem", staged_transactions=staged_rows
    )
    assert actual == [(1, "TOO_LONG"), (2, "OVERFLOW"), (3, "NOT_A_NUMBER")]


def test_case_spans_gaps_up_to_30_days_and_rerun_is_idempotent(
    spark, make_bank, tmp_path
):
    times = [
        NOON,
        NOON + timedelta(days=30),
        NOON + timedelta(days=60) + ONE_MICROSECOND,
    ]
    # Synthetic replies: one too early, one unclear, and two tied on timestamp.
    replies = [
        (times[1] - ONE_MICROSECOND, "Да"),
        (times[1], "Данные"),
        (times[1], "Нет"),
        (times[1], "Да"),
    ]
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[
            row
            for n, time in enumerate(times)
            for row in (
                make_payment(10 + n, 1, time - ONE_MICROSECOND, 100),
                make_outgoing_payment(n, 1, time, 100),
            )
        ],
        past_reviews=[
            {"review_id": n, "client_id": 1, "reviewed_at": time, "reply": reply}
            for n, (time, reply) in enumerate(replies)
        ],
    )
    for _ in range(2):
        assert collect_tuples(monitoring_cases(spark, bank.folder, str(tmp_path))) == [
            (1, times[0], times[1], 2, 200, 0, 2, 0, 2, "NO"),
            (1, times[2], times[2], 1, 100, 0, 1, 0, None, None),
        ]
    evidence_df = CaseStore(spark, str(tmp_path)).evidence.read()
    assert collect_tuples(evidence_df, "transaction_id", "opened_at") == [
        (0, NOON),
        (1, NOON),
        (2, times[2]),
    ]
