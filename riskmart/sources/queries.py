"""Entry points for ingestion and for generating load-test data sized to match an export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart.runtime import new_scratch_path
from riskmart.schemas import ACCOUNTS, CLIENTS, TRANSACTIONS, Relation
from riskmart.sources import synthetic
from riskmart.sources.bank import CORE_COLUMNS, Bank
from riskmart.sources.messages import MessageStore
from riskmart.sources.synthetic import DEFAULT_AS_OF, DEFAULT_SEED
from riskmart.sources.tables import AppendTable


def _write_and_read_back(df: DataFrame, relation: Relation) -> DataFrame:
    spark = df.sparkSession
    table = AppendTable(spark, new_scratch_path(spark, relation.name), relation)
    table.append(df)
    return table.read()


def ingest_payment_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store or quarantine each raw payment message, and return its status and typed values."""
    store = MessageStore(spark, new_scratch_path(spark, "inbox"))
    store.ingest(Bank(spark, source_dir).read("payment_messages"))
    return store.outcomes()


def synth_clients(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a client table with the same row count as the exported one."""
    count = Bank(spark, source_dir).clients.count()
    return _write_and_read_back(
        synthetic.generate_clients(spark, count, seed, as_of), CLIENTS
    )


def synth_accounts(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate one to three accounts for each exported client."""
    clients = Bank(spark, source_dir).clients
    return _write_and_read_back(
        synthetic.generate_accounts(clients, seed, as_of), ACCOUNTS
    )


def synth_transactions(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate six months of payments for the exported accounts, matching the payment count."""
    bank = Bank(spark, source_dir)
    count, (start, end) = bank.payments().count(), synthetic.get_payment_period(as_of)
    payments = synthetic.generate_transactions(bank.accounts, count, start, end, seed)
    return _write_and_read_back(payments, TRANSACTIONS)


def inject_anomalies(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the exported payments with about 1% turned into high-value anomalies."""
    payments = Bank(spark, source_dir).payments(*CORE_COLUMNS, "description")
    return synthetic.inject_payment_anomalies(payments, seed=seed)
