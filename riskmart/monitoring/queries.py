"""Entry points for transaction monitoring over a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.monitoring import anomalies, patterns
from riskmart.monitoring.cases import CaseStore
from riskmart.operators.rows import get_latest_records, union_all
from riskmart.runtime import new_scratch_path
from riskmart.sources.bank import Bank
from riskmart.warehouse.history import get_client_snapshots
from riskmart.warehouse.turnover import compute_client_metrics, monthly_turnover


def anomalous_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payments that triggered anomaly flags, as evidence for risk officers."""
    facts = Bank(spark, source_dir).facts("description", "counterparty_inn")
    return anomalies.find_anomalous_payments(facts)


def anomaly_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the anomaly rule at several threshold factors to help tune the review workload."""
    bank = Bank(spark, source_dir)
    return anomalies.sweep_anomaly_thresholds(bank.facts(), bank.clients)


def robust_payment_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unusually large payments using the median and median absolute deviation."""
    return anomalies.median_outliers(Bank(spark, source_dir).facts())


def industry_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three risky clients per industry by anomaly ratio."""
    bank = Bank(spark, source_dir)
    return anomalies.build_review_queue(
        compute_client_metrics(monthly_turnover(bank.facts())), bank.clients
    )


def anomaly_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the description terms associated with anomalous payments."""
    return anomalies.compute_anomaly_term_lift(
        Bank(spark, source_dir).facts("description")
    )


def pass_through_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find outgoing payments that forward nearly all of a receipt within 24 hours."""
    return patterns.pass_throughs(Bank(spark, source_dir).facts())


def split_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find large sums split into smaller payments to one counterparty within three days."""
    return patterns.split_payments(Bank(spark, source_dir).facts("counterparty_inn"))


def monitoring_cases(
    spark: SparkSession, source_dir: str, cases_dir: str | None = None
) -> DataFrame:
    """Group all payment alerts into persisted cases, each with the review that resolved it."""
    bank = Bank(spark, source_dir)
    case_store = CaseStore(spark, cases_dir or new_scratch_path(spark, "cases"))
    return case_store.refresh(bank.facts("counterparty_inn"), bank.read("past_reviews"))


def dormant_account_wakeups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts reactivated after at least 180 days of inactivity."""
    return patterns.find_account_reactivations(Bank(spark, source_dir).facts())


def double_booked_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate payments entered under different transaction ids."""
    return patterns.double_bookings(Bank(spark, source_dir).transactions)


def inactive_client_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments made while the client was inactive, using each payment's latest version."""
    bank = Bank(spark, source_dir)
    payment_versions = union_all(
        [bank.transactions, bank.read("transaction_extracts")]
    ).select(
        "transaction_id", "account_id", "transaction_date", "amount", "extracted_at"
    )
    latest_payments = get_latest_records(
        payment_versions, ["transaction_id"], "extracted_at"
    )
    snapshots = get_client_snapshots(bank.clients, bank.read("client_extracts"))
    return patterns.find_inactive_client_payments(
        latest_payments, bank.accounts, snapshots
    )
