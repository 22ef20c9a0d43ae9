"""Match the debit and credit legs of transfers between clients as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskmart.functions.clock import interval_sql
from riskmart.network.transfers import filter_client_transfers
from riskmart.operators.ordered import Aggregate, with_preceding_aggregates
from riskmart.schemas import MONEY_TYPE, Relation
from riskmart.sources.bank import CORE_COLUMNS, build_client_facts
from riskmart.sources.tables import KeyedTable
from riskmart.streaming.job import format_batch_label
from riskmart.streaming.ledger import LedgerJob

SETTLEMENT_WINDOW = timedelta(hours=24)

TRANSFER_LEGS = Relation(
    "transfer_sides",
    {
        "transaction_id": "bigint",
        "payer_id": "bigint",
        "payee_id": "bigint",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
        "is_debit": "boolean",
    },
)

TRANSFER_MATCHES = Relation(
    "transfer_matches",
    {
        "debit_id": "bigint",
        "payer_id": "bigint",
        "payee_id": "bigint",
        "debit_at": "timestamp_ntz",
        "amount": MONEY_TYPE,
        "credit_id": "bigint",
        "credit_at": "timestamp_ntz",
    },
)


class TransferMatching(LedgerJob):
    """Matches each debit between clients to its earliest credit in the next 24 hours, if any.

    The legs may arrive in either order. An unmatched debit is stored immediately and updated
    whenever a candidate credit arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, accounts: DataFrame, clients: DataFrame
    ) -> None:
        super().__init__(spark, folder, TRANSFER_LEGS)
        self.accounts = accounts
        self.clients = clients
        self.matches = KeyedTable(
            spark, f"{folder}/matches", TRANSFER_MATCHES, ["debit_id", "payee_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("transaction_id", *CORE_COLUMNS, "counterparty_inn")

    def enrich(self, payments_df: DataFrame) -> DataFrame:
        facts_df = build_client_facts(payments_df, self.accounts, self.clients)
        return filter_client_transfers(facts_df, self.clients).selectExpr(
            "*",
            "transaction_type = 'OUTCOME' AS is_debit",
            "IF(is_debit, client_id, counterparty_id) AS payer_id",
            "IF(is_debit, counterparty_id, client_id) AS payee_id",
        )

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        keys = ["payer_id", "payee_id", "amount"]
        debits_df = self.around(new_df, keys, SETTLEMENT_WINDOW, timedelta(0)).filter(
            "is_debit"
        )
        candidates_df = self.around(new_df, keys, SETTLEMENT_WINDOW, SETTLEMENT_WINDOW)
        legs_df = debits_df.unionByName(candidates_df.filter("NOT is_debit"))
        # In descending time order, all credits at or after a debit's timestamp precede that debit.
        order_by = [desc("transaction_date"), "is_debit", "transaction_id"]
        next_credit = Aggregate(
            "min", "IF(is_debit, NULL, struct(transaction_date, transaction_id))"
        )
        in_window = f"credit.transaction_date <= transaction_date + {interval_sql(SETTLEMENT_WINDOW)}"
        matches_df = (
            with_preceding_aggregates(legs_df, keys, order_by, credit=next_credit)
            .filter("is_debit")
            .selectExpr(
                *keys,
                "transaction_id AS debit_id",
                "transaction_date AS debit_at",
                f"IF({in_window}, credit.transaction_id, NULL) AS credit_id",
                f"IF({in_window}, credit.transaction_date, NULL) AS credit_at",
            )
        )
        self.matches.upsert(matches_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.matches.read()
