"""Alerts on large payments. Late-arriving payments can add, update or retract an alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskmart.functions.risk import exceeds_mean
from riskmart.operators.ordered import Timeline, aggregate_history_as_of
from riskmart.runtime import materialize
from riskmart.schemas import MONEY_TOTAL_TYPE, Relation
from riskmart.sources.tables import KeyedTable
from riskmart.streaming.job import format_batch_label
from riskmart.streaming.ledger import ACCOUNT_PAYMENTS, LedgerJob, account_payments

LOOKBACK_PERIOD = timedelta(days=30)
MIN_HISTORY_PAYMENTS = 3

ALERTS = Relation(
    "payment_alerts",
    {
        **ACCOUNT_PAYMENTS.columns,
        "history_count": "bigint",
        "history_amount": MONEY_TOTAL_TYPE,
    },
)


class PaymentAlerts(LedgerJob):
    """Alerts on payments far above their account's trailing 30-day mean.

    A new payment falls in the lookback window of payments in the following 30 days, so those are
    re-evaluated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ACCOUNT_PAYMENTS)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ALERTS, ["transaction_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return account_payments(stream_df)

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        history_df = self.around(
            new_df, ["account_id"], LOOKBACK_PERIOD, LOOKBACK_PERIOD
        )
        history_df = history_df.select(*ACCOUNT_PAYMENTS.columns, "is_lead_in")
        if not self.in_first_batch():
            history_df = materialize(history_df)
        is_affected = "NOT is_lead_in"
        alerts_df = (
            aggregate_history_as_of(
                is_affected,
                Timeline(history_df, "transaction_date", "transaction_id"),
                ["account_id"],
                span=LOOKBACK_PERIOD,
                recent={"history_count": "1", "history_amount": "amount"},
            )
            .filter(f"history_count >= {MIN_HISTORY_PAYMENTS}")
            .filter(exceeds_mean("amount", "history_amount", "history_count"))
        )
        affected_df = history_df.filter(is_affected)
        stale_df = self.alerts.read(
            lambda df: df.join(affected_df, "transaction_id", "left_semi")
        )
        self.alerts.upsert(alerts_df, format_batch_label(batch_id), replacing=stale_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
