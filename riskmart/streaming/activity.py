"""Detect unusual account activity: high daily payment velocity and payment bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, unix_seconds

from riskmart.functions.clock import as_instant, interval_sql, month_start
from riskmart.operators.rows import union_all
from riskmart.runtime import bounded_tasks, materialize
from riskmart.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, Relation
from riskmart.sources.tables import KeyedTable
from riskmart.streaming.job import format_batch_label
from riskmart.streaming.ledger import ACCOUNT_PAYMENTS, LedgerJob, account_payments

WINDOW_HOURS = 24
SLIDE_HOURS = 6
MIN_WINDOW_PAYMENTS = 10

BURST_GAP = timedelta(minutes=30)
MIN_BURST_PAYMENTS = 5

HIGH_VELOCITY_WINDOWS = Relation(
    "busy_windows",
    {
        "account_id": "bigint",
        "window_start": "timestamp_ntz",
        "tx_count": "bigint",
        "turnover": MONEY_TOTAL_TYPE,
        "max_amount": MONEY_TYPE,
    },
)

PAYMENT_SESSIONS = Relation(
    "payment_runs",
    {
        "account_id": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "tx_count": "bigint",
        "turnover": MONEY_TOTAL_TYPE,
        "end_month": "date",
    },
)


class VelocityWindows(LedgerJob):
    """Reports accounts with many payments in a 24-hour window that slides every six hours.

    Only windows containing a new payment are recomputed. Counts never decrease, so a reported
    window is never retracted, and windows below the threshold need not be stored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ACCOUNT_PAYMENTS)
        keys = ["account_id", "window_start"]
        self.windows = KeyedTable(
            spark, f"{folder}/windows", HIGH_VELOCITY_WINDOWS, keys
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return account_payments(stream_df)

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        window_duration = timedelta(hours=WINDOW_HOURS)
        window = F.window(
            "transaction_date", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"
        )
        history_df = self.around(
            new_df, ["account_id"], window_duration, window_duration
        )
        high_velocity_df = (
            history_df.groupBy("account_id", window["start"].alias("window_start"))
            .agg(
                expr("count(*) AS tx_count"),
                expr("sum(abs(amount)) AS turnover"),
                expr("max(amount) AS max_amount"),
                expr(f"max(batch_id) = {batch_id} AS has_arrival"),
            )
            .filter(f"has_arrival AND tx_count >= {MIN_WINDOW_PAYMENTS}")
        )
        # A small batch can touch much of the ledger, so base the task count on the data scanned.
        with bounded_tasks(self.spark, history_df):
            self.windows.upsert(high_velocity_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.windows.read()


def merge_sessions(sessions_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each account's payment sessions that are at most ``max_gap`` apart."""
    window = Window.partitionBy("account_id").orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("reached", max_prior_end)
        .withColumn("breaks", expr(f"first_at > reached + {interval_sql(max_gap)}"))
        .withColumn("run_no", count_if("breaks").over(window))
        .groupBy("account_id", "run_no")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(tx_count) AS tx_count"),
            expr("sum(turnover) AS turnover"),
        )
        .drop("run_no")
    )


class PaymentBursts(LedgerJob):
    """Sessionizes each account's payments, splitting on gaps of more than 30 minutes.

    Short sessions are stored too, since a late payment can merge them into a burst. Payments in the
    same 30-minute bucket always share a session, so they are pre-aggregated per bucket. The number
    of buckets then bounds the rows that even a heavily skewed account sends to one task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ACCOUNT_PAYMENTS)
        keys = ["account_id", "first_at"]
        self.runs = KeyedTable(
            spark, f"{folder}/runs", PAYMENT_SESSIONS, keys, partition_by=["end_month"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return account_payments(stream_df)

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if self.runs.has(label):
            return
        bucket = floor(
            unix_seconds(as_instant("transaction_date")) / BURST_GAP.total_seconds()
        )
        new_sessions_df = (
            new_df.groupBy("account_id", bucket.alias("slot"))
            .agg(
                expr("min(transaction_date) AS first_at"),
                expr("max(transaction_date) AS last_at"),
                expr("count(*) AS tx_count"),
                expr("sum(abs(amount)) AS turnover"),
            )
            .drop("slot")
        )
        adjacent_df = (
            self._stored_runs_near(new_df) if self.runs.commits() else self.runs.read()
        )
        sessions_df = union_all([new_sessions_df, adjacent_df])
        merged_df = merge_sessions(sessions_df, BURST_GAP).withColumn(
            "end_month", month_start("last_at")
        )
        self.runs.upsert(merged_df, label, replacing=adjacent_df)

    def result(self) -> DataFrame:
        return (
            self.runs.read()
            .filter(f"tx_count >= {MIN_BURST_PAYMENTS}")
            .drop("end_month")
        )

    def _stored_runs_near(self, new_df: DataFrame) -> DataFrame:
        bounds_df = new_df.groupBy("account_id").agg(
            expr(f"min(transaction_date) - {interval_sql(BURST_GAP)} AS since"),
            expr(f"max(transaction_date) + {interval_sql(BURST_GAP)} AS until"),
        )
        (first_month,) = bounds_df.agg(month_start("min(since)")).first()

        # A session's end time never decreases, so if an old version passes, the latest does too.
        def filter_overlapping(sessions_df: DataFrame) -> DataFrame:
            recent_df = sessions_df.filter(col("end_month") >= lit(first_month))
            return recent_df.join(bounds_df, "account_id").filter(
                "first_at <= until AND last_at >= since"
            )

        return materialize(self.runs.read(filter_overlapping).drop("since", "until"))
