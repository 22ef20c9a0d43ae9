"""Entry points for running individual warehouse steps and audits on an export directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.functions.clock import date_key, time_literal
from riskmart.runtime import new_scratch_path
from riskmart.schemas import CALENDAR_END, CALENDAR_START
from riskmart.sources.bank import CORE_COLUMNS, EXPORT_TABLES, Bank
from riskmart.sources.tables import AppendTable
from riskmart.warehouse import audits, history, mart, reports
from riskmart.warehouse.deliveries import list_source_batches, list_extract_batches
from riskmart.warehouse.dimensions import fill_calendar, load_clients
from riskmart.warehouse.facts import count_lookup_matches, resolve_keys
from riskmart.warehouse.key_map import PAYMENT_KEYS, extend_key_map
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.source_layer import load_source_tables, compute_table_totals
from riskmart.warehouse.star import Dimensions, preview_facts


def _resolve_payment_keys(bank: Bank, *columns: str) -> DataFrame:
    payments = bank.payments(*CORE_COLUMNS, *columns)
    return resolve_keys(payments, bank.accounts, Dimensions.preview(bank))


def load_source_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk load the operational tables and return control totals for the eight base tables."""
    bank = Bank(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.create()
    inputs = {
        name: bank.read_supplied(export) for name, export in EXPORT_TABLES.items()
    }
    load_source_tables(warehouse, inputs)
    return compute_table_totals(warehouse)


def load_dim_date(
    spark: SparkSession,
    source_dir: str,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Load the date dimension and return it with the payment count for each day."""
    warehouse = Warehouse.scratch(spark)
    fill_calendar(warehouse, start_date, end_date)
    daily_counts = (
        Bank(spark, source_dir)
        .payments("transaction_date")
        .groupBy(date_key("transaction_date").alias("date_id"))
        .agg(expr("count(*) AS payment_count"))
    )
    return (
        warehouse.dim_date.read()
        .join(daily_counts, "date_id", "left")
        .fillna({"payment_count": 0})
    )


def load_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the export and then each extract into the client dimension, and return it."""
    warehouse = Warehouse.scratch(spark)
    for batch in list_source_batches(Bank(spark, source_dir), "clients"):
        load_clients(warehouse, batch)
    return warehouse.dim_client.read().drop("extracted_at")


def monthly_client_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cash flow report: income, outflows and net cash flow per client and month."""
    bank = Bank(spark, source_dir)
    dimensions = Dimensions.preview(bank)._asdict()
    return reports.MONTHLY_CLIENT_SUMMARY.over(facts=preview_facts(bank), **dimensions)


def industry_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the portfolio risk report: anomaly rate and income trend breakdown per industry."""
    bank = Bank(spark, source_dir)
    return reports.INDUSTRY_RISK_SUMMARY.over(
        profile=mart.build_scratch_mart(bank).profile.read(),
        dim_client=Dimensions.preview(bank).dim_client,
    )


def top_anomaly_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monitoring report: all flagged clients, by descending anomaly ratio."""
    bank = Bank(spark, source_dir)
    profile = mart.build_scratch_mart(bank).profile.read()
    flagged_clients = profile.filter("has_anomaly_tx = 1").selectExpr(
        "client_id_nk AS client_id"
    )
    facts = preview_facts(bank, of_clients=flagged_clients)
    return reports.TOP_ANOMALY_CLIENTS.over(profile=profile, facts=facts)


def key_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the exported payments that match each dimension and those a load would accept."""
    return count_lookup_matches(_resolve_payment_keys(Bank(spark, source_dir)))


def rejected_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the payments the fact load rejects and return them with all rejection reasons."""
    quarantine = Warehouse.scratch(spark).rejected
    rejected = _resolve_payment_keys(Bank(spark, source_dir), "description").filter(
        "rejected"
    )
    quarantine.replace(rejected.withColumn("extracted_at", time_literal(None)))
    return quarantine.read().drop("transaction_type", "description", "extracted_at")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign surrogate keys to payments in the export, then the extracts; return the key map."""
    bank = Bank(spark, source_dir)
    key_map = AppendTable(spark, new_scratch_path(spark, "payment-keys"), PAYMENT_KEYS)
    extend_key_map(key_map, {0: bank.transactions})
    extracts = enumerate(list_extract_batches(bank, "transactions"), start=1)
    extend_key_map(
        key_map,
        {batch_no: extract.read("transactions") for batch_no, extract in extracts},
    )
    return key_map.read()


def client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 client history: every attribute version with its validity period."""
    bank = Bank(spark, source_dir)
    table = history.get_history_table(spark, new_scratch_path(spark, "client-history"))
    history.merge_history(table, bank.clients)
    history.merge_history(table, bank.read("client_extracts"))
    return table.read().drop("seen_at")


def client_upsert_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the inserts, updates and unapplied industry changes for each client extract."""
    bank = Bank(spark, source_dir)
    return history.audit_upserts(
        history.get_client_snapshots(bank.clients, bank.read("client_extracts"))
    )


def source_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source payments with loaded facts per month and currency."""
    return audits.reconcile(_resolve_payment_keys(Bank(spark, source_dir), "currency"))


def stale_fact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return facts that no longer match their source because loads never apply corrections."""
    bank = Bank(spark, source_dir)
    extracts = bank.read("transaction_extracts")
    return audits.find_stale_facts(bank.facts_among(extracts, "description"), extracts)


def profile_fanout_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each client's lifetime totals with fan-out totals that count each month once per fact."""
    bank = Bank(spark, source_dir)
    return mart.with_fanout_totals(
        mart.with_client_metrics(bank.clients, bank.facts())
    ).selectExpr(
        "client_id AS client_id_nk",
        "total_transactions",
        "total_income_all_time",
        "fanout_transactions",
        "fanout_income",
    )


def keyword_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's ten most frequent payment phrases."""
    return mart.get_top_phrases(Bank(spark, source_dir).facts("description"))
