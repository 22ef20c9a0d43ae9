"""Tests for the data mart and its reports against manually calculated results."""

from decimal import Decimal
from itertools import count

import pytest

from riskmart.review.features import summarize_portfolio, with_risk_features
from riskmart.warehouse import queries
from riskmart.warehouse.mart import build_client_profiles, preview_profiles
from riskmart.warehouse.star import Dimensions, preview_facts
from tests.support import account, make_client, make_payment, records, collect_tuples

OUT = "OUTCOME"


@pytest.fixture
def bank_of(make_bank):
    """Build a bank export from ``client id: (industry, [(month of 2024, amount, direction?), ...])``."""

    def build_export(histories):
        transaction_ids = count()
        return make_bank(
            bank_clients=[
                make_client(client_id, industry=industry)
                for client_id, (industry, _) in histories.items()
            ],
            bank_accounts=[account(client_id, client_id) for client_id in histories],
            bank_transactions=[
                make_payment(
                    next(transaction_ids),
                    client_id,
                    f"2024-{month:02d}-15",
                    *payment_args,
                )
                for client_id, (_, payments) in histories.items()
                for month, *payment_args in payments
            ],
        )

    return build_export


@pytest.fixture
def six_clients(bank_of):
    return bank_of(
        {
            1: ("IT", [(1, 100), (2, 200), (5, 300), (6, 700)]),
            2: ("IT", [(1, 1000)] + [(2, 1)] * 10),
            3: ("Retail", [(1, 50), (2, 50)]),
            4: ("Retail", [(1, 80, OUT), (2, 60)]),
            5: (None, []),
            6: ("Retail", [(1, 100)] + [(1, 1, OUT)] * 10),
        }
    )


def collect_ordered_rows(df, *columns):
    return [tuple(row[name] for name in columns or row) for row in records(df)]


def test_profiles_skip_inactive_months_and_flag_only_above_ten_times_mean(six_clients):
    features_df = with_risk_features(preview_profiles(six_clients))
    metrics_df = features_df.drop(
        "client_sk", "company_name", "industry", "region", "is_active"
    )
    assert collect_tuples(metrics_df) == [
        (1, 700, 400, "GROWTH", 1300, 4, 0, "Нет данных", 1, False),
        (2, 10, 505, "DECLINE", 1010, 11, 1, "Нет данных", -1, True),
        (3, 50, 50, "STABLE", 100, 2, 0, "Нет данных", 0, False),
        (4, 60, 30, "NEW", 60, 2, 0, "Нет данных", -2, False),
        (5, 0, 0, None, 0, 0, 0, "Нет данных", None, False),
        (6, 100, 100, "NEW", 100, 11, 0, "Нет данных", -2, False),
    ]


def test_fanout_totals_and_anomaly_factor_are_configurable(six_clients):
    star_schema = preview_facts(six_clients, "description"), Dimensions.preview(
        six_clients
    )
    profiles_df = build_client_profiles(*star_schema, factor=2, fanout_totals=True)
    columns = (
        "client_id_nk",
        "total_income_all_time",
        "total_transactions",
        "has_anomaly_tx",
    )
    assert collect_tuples(profiles_df, *columns) == [
        (1, 5200, 16, 1),
        (2, 11110, 121, 1),
        (3, 200, 4, 0),
        (4, 120, 4, 0),
        (5, 0, 0, 0),
        (6, 1100, 121, 1),
    ]


def test_null_industry_is_included_in_risk_summary_but_not_portfolio(
    spark, six_clients
):
    assert collect_ordered_rows(
        queries.industry_risk_summary(spark, six_clients.folder)
    ) == [
        ("IT", 2, 2310, 15, 1, Decimal("50.0"), 1, 0, 1),
        (None, 1, 0, 0, 0, 0, 0, 0, 0),
        ("Retail", 3, 260, 15, 0, 0, 0, 1, 0),
    ]
    portfolio_df = summarize_portfolio(preview_profiles(six_clients))
    assert collect_ordered_rows(portfolio_df) == [
        ("IT", 2310, 2, 1),
        ("Retail", 260, 3, 0),
    ]


def test_monthly_client_summary_is_registered_as_view(spark, six_clients):
    assert queries.monthly_client_summary(spark, six_clients.folder).count() == 11
    january_df = spark.sql(
        "FROM v_monthly_client_summary |> WHERE client_id_nk = 4 AND month_num = 1"
    )
    assert collect_tuples(
        january_df, "total_income", "total_outcome", "net_cashflow"
    ) == [(0, 80, -80)]


def test_anomaly_ratios_are_rounded_once_and_sorted_nulls_first(spark, bank_of):
    bank = bank_of(
        {
            1: ("IT", [(1, 1000)] + [(2, 1)] * 10),
            2: ("IT", [(1, 100)] + [(1, 0)] * 20_000),
            3: ("IT", [(1, 5), (1, -5)]),
            4: ("IT", [(1, -1), (1, -3)]),
        }
    )
    report_df = queries.top_anomaly_clients(spark, bank.folder)
    assert collect_ordered_rows(
        report_df, "client_id_nk", "max_single_tx", "avg_tx_amount", "anomaly_ratio"
    ) == [
        (3, 5, 0, None),
        (2, 100, 0, 20_001),
        (1, 1000, Decimal("91.82"), Decimal("10.9")),
        (4, -1, -2, Decimal("0.5")),
    ]


def test_anomaly_rate_uses_half_up_rounding(spark, bank_of):
    bank = bank_of(
        {
            client_id: ("IT", [] if client_id else [(1, 5), (1, -5)])
            for client_id in range(16)
        }
    )
    report_df = queries.industry_risk_summary(spark, bank.folder)
    assert collect_tuples(report_df, "anomaly_rate_pct") == [(Decimal("6.3"),)]
