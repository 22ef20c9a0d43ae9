"""Payment streams that keep their state in a ledger table instead of in the state store.

Lateness is unbounded, so no watermark could evict state, and a late payment can update or retract
earlier results. Per-key state would grow indefinitely and put a skewed account's history in one
task. With a ledger, a micro-batch reads only the time ranges it affects, and can use the batch
operators that distribute a skewed account across many tasks.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from riskmart.functions.clock import interval_sql, month_start, within_calendar
from riskmart.operators.joins import skew_join
from riskmart.operators.rows import build_month_filter
from riskmart.runtime import bounded_tasks, materialize
from riskmart.schemas import MONEY_TYPE, Relation
from riskmart.sources.tables import MonthlyTable
from riskmart.streaming.job import StreamJob, format_batch_label

ACCOUNT_PAYMENTS = Relation(
    "account_payments",
    {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
    },
)


def account_payments(payments_df: DataFrame) -> DataFrame:
    """Select payments to monitor: any type, with an account and a date in the calendar range."""
    valid_df = payments_df.filter("account_id IS NOT NULL").filter(
        within_calendar("transaction_date")
    )
    return valid_df.select(*ACCOUNT_PAYMENTS.columns)


class LedgerJob(StreamJob):
    """Appends each payment to the ledger exactly once and passes only new rows to ``update``."""

    def __init__(self, spark: SparkSession, folder: str, relation: Relation) -> None:
        super().__init__(spark, folder)
        schema = relation.with_columns(batch_id="bigint")
        self.ledger = MonthlyTable(
            spark, f"{folder}/ledger", schema, order="transaction_id"
        )

    def enrich(self, payments_df: DataFrame) -> DataFrame:
        """Transform deduplicated payments that are not yet in the ledger into ledger rows."""
        return payments_df

    @abstractmethod
    def update(self, new_df: DataFrame, batch_id: int) -> None:
        """Update the result for the ledger rows that this batch added. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # A query splits its input files using the config it was started with.
        with bounded_tasks(stream_df.sparkSession):
            return super().start(stream_df, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if not self.ledger.has(label):
            self.ledger.compact_after(self.batches_per_compaction)
            ledger_cols = {
                "batch_id": lit(batch_id),
                "month_start": month_start("transaction_date"),
            }
            with bounded_tasks(batch_df.sparkSession, batch_df):
                self.ledger.append(
                    self.enrich(self.ledger.unseen(batch_df)).withColumns(ledger_cols),
                    label,
                )
        new_df = self.ledger.added_by(label)
        with bounded_tasks(self.spark, new_df):
            self.update(new_df, batch_id)

    def in_first_batch(self) -> bool:
        """Return whether the ledger contains only the current batch."""
        return len(self.ledger.commits()) == 1

    def around(
        self,
        new_df: DataFrame,
        keys: Sequence[str],
        lookback: timedelta,
        lookahead: timedelta,
    ) -> DataFrame:
        """Read ledger rows with a new row's key, from ``lookback`` before to ``lookahead`` after it.

        A key's time ranges are merged within each month, and only those months are scanned.
        ``is_lead_in`` flags rows included only as lookback context. For every other row, the result
        includes all rows with the same key that are at most ``lookback`` older.
        """
        if self.in_first_batch():
            return new_df.withColumn("is_lead_in", lit(False))
        months = sequence(
            month_start("since"), month_start("until"), expr("INTERVAL 1 MONTH")
        )
        ranges_df = materialize(
            new_df.groupBy(*keys, "month_start")
            .agg(
                expr(f"min(transaction_date) - {interval_sql(lookback)} AS since"),
                expr(f"max(transaction_date) + {interval_sql(lookahead)} AS until"),
            )
            .withColumn("month_start", explode(months))
            .groupBy(*keys, "month_start")
            .agg(expr("min(since) AS since"), expr("max(until) AS until"))
        )
        ledger_df = self.ledger.read().filter(build_month_filter(ranges_df))
        return (
            skew_join(
                ledger_df, ranges_df, [*keys, "month_start"], spread="transaction_id"
            )
            .filter("transaction_date BETWEEN since AND until")
            .withColumn(
                "is_lead_in",
                expr(f"transaction_date < since + {interval_sql(lookback)}"),
            )
            .select(*new_df.columns, "is_lead_in")
        )
