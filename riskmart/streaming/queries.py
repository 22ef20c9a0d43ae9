"""Entry points that run a streaming job over a directory of export files and return its result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans.loading import load_dimensions
from riskmart.runtime import new_scratch_path
from riskmart.sources.bank import Bank
from riskmart.streaming.activity import PaymentBursts, VelocityWindows
from riskmart.streaming.alerts import PaymentAlerts
from riskmart.streaming.feed import MessageQuality
from riskmart.streaming.loads import ClientUpsert, FactLoad
from riskmart.streaming.matching import TransferMatching
from riskmart.streaming.totals import MonthlyTurnover, RiskFlags
from riskmart.warehouse.deliveries import SourceBatch
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.star import Dimensions

# Input limit per core per micro-batch, so a backlog is processed in restartable increments.
_BYTES_PER_CORE = 512 * 2**20


def _read_stream(bank: Bank, table: str = "bank_transactions") -> DataFrame:
    max_bytes = _BYTES_PER_CORE * bank.spark.sparkContext.defaultParallelism
    return bank.stream(table, maxBytesPerTrigger=str(max_bytes))


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or new_scratch_path(spark, "stream")


def stream_fact_load(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream payments into the fact table with exactly-once semantics and return the facts.

    For all entry points in this module, reusing ``state_dir`` resumes from the previous run and
    reads only new files. If it is omitted, the job starts with empty state in a scratch directory.
    """
    bank = Bank(spark, source_dir)
    warehouse = Warehouse(spark, state_dir) if state_dir else Warehouse.scratch(spark)
    load_dimensions(warehouse, SourceBatch.of_export(bank, datetime.now()))
    job = FactLoad(warehouse, f"{warehouse.root}/fact_stream", bank.accounts)
    facts = job.catch_up(_read_stream(bank))
    return (
        Dimensions.stored_in(warehouse)
        .with_client_ids(facts)
        .select(
            "fact_id",
            "transaction_id_nk",
            "client_id_nk",
            "date_id",
            "type_id",
            "amount_rub",
            "description",
        )
    )


def stream_client_upsert(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert streamed extracts into the client dimension, handling late and duplicate rows."""
    bank = Bank(spark, source_dir)
    job = ClientUpsert(spark, _resolve_state_dir(spark, state_dir))
    job.seed(bank.clients)
    return job.catch_up(_read_stream(bank, "client_extracts"))


def stream_monthly_turnover(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate monthly income, outflow and net cash flow per client."""
    bank = Bank(spark, source_dir)
    job = MonthlyTurnover(
        spark, _resolve_state_dir(spark, state_dir), bank.accounts, bank.clients
    )
    return job.catch_up(_read_stream(bank))


def stream_risk_flags(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update each client's anomaly flag, income trend and risk flag as payments arrive."""
    bank = Bank(spark, source_dir)
    job = RiskFlags(
        spark, _resolve_state_dir(spark, state_dir), bank.accounts, bank.clients
    )
    return job.catch_up(_read_stream(bank))


def stream_payment_alerts(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag payments above ten times their account's recent mean, revising alerts on late data."""
    job = PaymentAlerts(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(_read_stream(Bank(spark, source_dir)))


def stream_message_quality(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count malformed, invalid and late messages in the raw payment feed by hour received."""
    job = MessageQuality(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(_read_stream(Bank(spark, source_dir), "payment_messages"))


def stream_velocity_windows(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find accounts with ten or more payments in a one-day sliding window."""
    job = VelocityWindows(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(_read_stream(Bank(spark, source_dir)))


def stream_payment_bursts(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Detect bursts of five or more payments in quick succession on an account."""
    job = PaymentBursts(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(_read_stream(Bank(spark, source_dir)))


def stream_transfer_matching(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Match the debit leg of each client-to-client transfer to its credit leg, if one arrives."""
    bank = Bank(spark, source_dir)
    job = TransferMatching(
        spark, _resolve_state_dir(spark, state_dir), bank.accounts, bank.clients
    )
    return job.catch_up(_read_stream(bank))
