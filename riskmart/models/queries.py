"""Entry points that train a model on a folder of exports and return its scores.

``watched_stems`` is a compliance watchlist of word stems to match in descriptions, such as those
for loans or promissory notes. Each client's match frequency is used as an additional feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskmart.models import clients, descriptions, outliers, scoring
from riskmart.sources.bank import Bank
from riskmart.warehouse.turnover import monthly_turnover

# Rows from this time onwards are held out of training for model evaluation.
TEST_PERIOD_START = datetime(2024, 9, 1)
EARLY_WARNING_TIME = datetime(2024, 7, 1)
FORECAST_MONTH = date(2024, 12, 1)


def risky_client_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = EARLY_WARNING_TIME,
    watched_stems: Sequence[str] = (),
) -> DataFrame:
    """Predict each client's probability of being flagged as risky, six months in advance."""
    bank = Bank(spark, source_dir)
    facts = bank.facts(scoring.is_watched_sql(watched_stems))
    return scoring.predict_early_risk(facts, bank.clients, cutoff)


def credit_decision_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = TEST_PERIOD_START,
    watched_stems: Sequence[str] = (),
) -> DataFrame:
    """Predict loan approval probability from application terms and the client's prior payments."""
    bank = Bank(spark, source_dir)
    facts = bank.facts(scoring.is_watched_sql(watched_stems))
    return scoring.approval_scores(
        bank.read("credit_applications"), facts, bank.clients, cutoff
    )


def review_triage_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = TEST_PERIOD_START,
    watched_stems: Sequence[str] = (),
) -> DataFrame:
    """Predict each review's probability of a document request, to avoid costly model calls."""
    bank = Bank(spark, source_dir)
    facts = bank.facts(scoring.is_watched_sql(watched_stems))
    return scoring.triage_scores(bank.read("past_reviews"), facts, bank.clients, cutoff)


def payment_direction_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Predict each payment's direction from its description, even if its type is missing."""
    bank = Bank(spark, source_dir)
    payments = bank.payments("transaction_date", "transaction_type", "description")
    return descriptions.direction_scores(payments, cutoff)


def client_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster clients into six segments by payment behaviour."""
    return clients.segment_clients(Bank(spark, source_dir).facts())


def income_forecast(
    spark: SparkSession, source_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return each client's forecast and actual income for ``month``."""
    return clients.forecast_monthly_income(
        monthly_turnover(Bank(spark, source_dir).facts()), month
    )


def payment_outlier_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each payment's outlier scores for amount, time, counterparty and text."""
    bank = Bank(spark, source_dir)
    return outliers.surprise_scores(bank.transactions, resolve=bank.facts_from)


def description_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discover topics in payment descriptions and return each client's topic distribution."""
    return descriptions.purpose_mix(Bank(spark, source_dir).facts("description"))
