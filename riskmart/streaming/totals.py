"""Incrementally update monthly turnover and risk flags per client without rebuilding the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.functions.risk import is_risky
from riskmart.schemas import MONEY_TYPE, Relation
from riskmart.sources.bank import CORE_COLUMNS, build_client_facts
from riskmart.sources.tables import KeyedTable
from riskmart.streaming.job import format_batch_label
from riskmart.streaming.ledger import ACCOUNT_PAYMENTS, LedgerJob
from riskmart.warehouse import turnover

FACTS = ACCOUNT_PAYMENTS.with_columns(transaction_type="string", client_id="bigint")

RISK_FLAGS = Relation(
    "risk_flags",
    {
        "client_id": "bigint",
        "total_transactions": "bigint",
        "max_single_tx": MONEY_TYPE,
        "has_anomaly_tx": "int",
        "income_trend_label": "string",
        "is_risky_client": "boolean",
    },
)


class MonthlyTurnover(LedgerJob):
    """Merges new facts into running totals by client and transaction month."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        accounts: DataFrame,
        clients: DataFrame,
    ) -> None:
        super().__init__(spark, state_dir, FACTS)
        self.accounts = accounts
        self.clients = clients
        self.months = turnover.get_turnover_table(
            spark, f"{state_dir}/monthly_turnover"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("transaction_id", *CORE_COLUMNS)

    def enrich(self, new_payments: DataFrame) -> DataFrame:
        return build_client_facts(new_payments, self.accounts, self.clients)

    def update(self, new_facts: DataFrame, batch_id: int) -> None:
        batch_totals = turnover.monthly_turnover(new_facts)
        turnover.merge_turnover(
            self.months, batch_totals, batch_id, format_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return turnover.build_cashflow_report(self.months.read())


class RiskFlags(MonthlyTurnover):
    """Recomputes risk flags from monthly totals for clients with new facts.

    A flag can be cleared when later payments raise the client's mean.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        accounts: DataFrame,
        clients: DataFrame,
    ) -> None:
        super().__init__(spark, state_dir, accounts, clients)
        self.flags = KeyedTable(
            spark, f"{state_dir}/risk_flags", RISK_FLAGS, ["client_id"]
        )

    def update(self, new_facts: DataFrame, batch_id: int) -> None:
        super().update(new_facts, batch_id)
        affected_ids = new_facts.select("client_id").distinct()
        totals = self.months.read(
            lambda df: df.join(affected_ids, "client_id", "left_semi")
        )
        metrics = turnover.compute_client_metrics(totals).withColumn(
            "is_risky_client", is_risky()
        )
        self.flags.upsert(metrics, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.flags.read()
