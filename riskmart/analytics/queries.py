"""Entry points for cash-flow, trend and credit analyses over an export directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart.analytics import cashflow, credit, drift, estimates, trends
from riskmart.sources.bank import CORE_COLUMNS, Bank
from riskmart.warehouse.turnover import monthly_turnover


def monthly_income_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's income history with moving average, previous income and trend label."""
    return trends.build_income_history(
        monthly_turnover(Bank(spark, source_dir).facts())
    )


def calendar_month_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute income trends and prior-year income by calendar month, including inactive months."""
    return trends.compute_calendar_trends(
        monthly_turnover(Bank(spark, source_dir).facts())
    )


def profile_backfill(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Backfill each client's month-end risk profiles for a year, for audits and backtests."""
    bank = Bank(spark, source_dir)
    return trends.build_month_end_profiles(
        monthly_turnover(bank.facts()), bank.clients, year
    )


def risk_feature_drift(
    spark: SparkSession, source_dir: str, baseline: date = date(2024, 1, 31)
) -> DataFrame:
    """Measure mart feature drift since a baseline month-end, to show when models need review."""
    return drift.compute_psi(
        profile_backfill(spark, source_dir, baseline.year), baseline
    )


def trend_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transitions between income-trend labels per industry."""
    bank = Bank(spark, source_dir)
    return trends.count_label_transitions(monthly_turnover(bank.facts()), bank.clients)


def cashflow_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cash flow and active clients by industry, region and quarter, with subtotals."""
    bank = Bank(spark, source_dir)
    return cashflow.compute_cashflow_subtotals(bank.facts(), bank.clients)


def account_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each account's end-of-day balances from its current balance."""
    bank = Bank(spark, source_dir)
    return cashflow.compute_daily_balances(bank.payments(*CORE_COLUMNS), bank.accounts)


def counterparty_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the counterparty concentration of each client's inflows and outflows."""
    return cashflow.compute_counterparty_concentration(
        Bank(spark, source_dir).facts("counterparty_inn")
    )


def recurring_payment_series(
    spark: SparkSession, source_dir: str, last_month: date = date(2024, 12, 1)
) -> DataFrame:
    """Find each client's fixed monthly inflows and outflows, and flag series that have ended."""
    facts = Bank(spark, source_dir).facts("counterparty_inn", "currency")
    return cashflow.find_recurring_payments(facts, last_month)


def credit_application_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application with the client's cash flow and anomaly flag at request time."""
    bank = Bank(spark, source_dir)
    return credit.application_features(bank.read("credit_applications"), bank.facts())


def approx_distinct_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per client."""
    return estimates.estimate_distinct_counterparties(
        Bank(spark, source_dir).facts("counterparty_inn")
    )


def approx_rolling_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate rolling 30-day active clients per industry and day."""
    facts = Bank(spark, source_dir).facts(client_columns=["industry"])
    return estimates.estimate_rolling_active_clients(facts)


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per industry and direction, as peer benchmarks."""
    return estimates.estimate_amount_percentiles(
        Bank(spark, source_dir).facts(client_columns=["industry"])
    )


def approx_heavy_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter counterparties that appear on at least 0.1% of all payments."""
    return estimates.find_frequent_counterparties(
        Bank(spark, source_dir).payments("counterparty_inn")
    )


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 20 payments per industry and month."""
    return estimates.stratified_sample(
        Bank(spark, source_dir).facts(client_columns=["industry"])
    )
