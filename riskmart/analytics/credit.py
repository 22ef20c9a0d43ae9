"""Point-in-time client features for credit applications."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from riskmart.functions.clock import time_literal_sql
from riskmart.functions.money import INCOME, OUTCOME, as_total, share
from riskmart.functions.risk import exceeds_mean
from riskmart.operators.ordered import Aggregate, Timeline, aggregate_history_as_of
from riskmart.runtime import self_cleaning

LOOKBACK_PERIOD = timedelta(days=90)

_ROLLING_SUMS = {"tx_count_90d": "1", "income_90d": INCOME, "outcome_90d": OUTCOME}
_LIFETIME_AGGREGATES = {
    "tx_count": Aggregate("sum", "1"),
    "total_amount": Aggregate("sum", "amount"),
    "max_amount": Aggregate("max", "amount"),
    "last_payment_at": Aggregate("max", "transaction_date"),
}


def _with_anomaly_flag(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "had_anomaly", exceeds_mean("max_amount", "total_amount", "tx_count")
    )


def with_client_history(
    events: Timeline, facts: DataFrame, **extra_aggs: Aggregate
) -> DataFrame:
    """Add the client's 90-day and lifetime aggregates over facts strictly before each event.

    Later facts never leak into a row, so the result is safe for model training.
    """
    payments = Timeline(facts, "transaction_date", "transaction_id")
    lifetime_aggs = _LIFETIME_AGGREGATES | extra_aggs
    return _with_anomaly_flag(
        aggregate_history_as_of(
            events,
            payments,
            ["client_id"],
            span=LOOKBACK_PERIOD,
            recent=_ROLLING_SUMS,
            ever=lifetime_aggs,
        )
    )


def get_client_history_as_of(
    as_of: datetime, facts: DataFrame, **extra_aggs: Aggregate
) -> DataFrame:
    """Compute ``with_client_history`` columns per client from facts before ``as_of``; no sort."""
    is_recent = f"transaction_date >= {time_literal_sql(as_of - LOOKBACK_PERIOD)}"
    rolling_aggs = {
        name: Aggregate("sum", f"IF({is_recent}, {expr}, 0)")
        for name, expr in _ROLLING_SUMS.items()
    }
    aggs = rolling_aggs | _LIFETIME_AGGREGATES | extra_aggs
    return _with_anomaly_flag(
        facts.filter(f"transaction_date < {time_literal_sql(as_of)}")
        .groupBy("client_id")
        .agg(*(agg.aggregate().alias(name) for name, agg in aggs.items()))
    )


@self_cleaning
def application_features(applications: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each application with the client's 90-day cash flow and anomaly flag at request time."""
    requests = applications.drop("requested_term_months", "status", "manager_comment")
    return with_client_history(
        Timeline(requests, "request_date", "application_id"), facts
    ).select(
        "application_id",
        "client_id",
        "tx_count_90d",
        as_total("income_90d").alias("income_90d"),
        as_total("outcome_90d").alias("outcome_90d"),
        "last_payment_at",
        "had_anomaly",
        when(F.expr("income_90d > 0"), share("requested_amount", "income_90d")).alias(
            "amount_to_income"
        ),
    )
