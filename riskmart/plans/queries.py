"""Entry points that load a folder of exports into a scratch warehouse and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans.end_to_end import build_warehouse
from riskmart.plans.loading import (
    compact_facts,
    merge_new_runs,
    run_load,
    run_loads,
    build_scratch_warehouse,
)
from riskmart.sources.bank import Bank
from riskmart.warehouse.audits import (
    compute_monthly_control_totals,
    compute_restatements,
)
from riskmart.warehouse.deliveries import list_source_batches, list_extract_batches
from riskmart.warehouse.layers import MART, Warehouse
from riskmart.warehouse.mart import find_profile_changes, refresh_mart
from riskmart.warehouse.reports import publish_reports
from riskmart.warehouse.star import Dimensions
from riskmart.warehouse.turnover import build_cashflow_report, get_turnover_table


def _load_all_facts(bank: Bank) -> DataFrame:
    warehouse = Warehouse.scratch(bank.spark)
    run_loads(warehouse, list_source_batches(bank))
    dimensions = Dimensions.stored_in(warehouse)
    return dimensions.describe(dimensions.with_client_ids(warehouse.facts.read()))


def load_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export and return the fact table with each fact's client id."""
    warehouse = build_scratch_warehouse(Bank(spark, source_dir))
    return (
        Dimensions.stored_in(warehouse)
        .with_client_ids(warehouse.facts.read())
        .select(
            "fact_id",
            "transaction_id_nk",
            "client_sk",
            "client_id_nk",
            "date_id",
            "type_id",
            "amount_rub",
            "description",
            "etl_processed_dt",
        )
    )


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each batch in its own run and return the facts with their run numbers."""
    return _load_all_facts(Bank(spark, source_dir)).selectExpr(
        "fact_id",
        "transaction_id_nk",
        "client_id_nk",
        "date_id",
        "transaction_type AS type_name",
        "amount_rub",
        "description",
        "run_no",
    )


def late_payment_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each extract's restatements of past months, to help decide when a month is final."""
    incremental_facts = _load_all_facts(Bank(spark, source_dir)).filter("run_no > 0")
    column_mapping = {"client_id_nk": "client_id", "etl_processed_dt": "extracted_at"}
    return compute_restatements(incremental_facts.withColumnsRenamed(column_mapping))


def load_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of pending payments that each incremental run read, matched and loaded."""
    warehouse = Warehouse.scratch(spark)
    run_loads(warehouse, list_source_batches(Bank(spark, source_dir)))
    return warehouse.runs.read()


def fact_table_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the fact table before and after its last load and return monthly control totals."""
    warehouse = Warehouse.scratch(spark)
    batches = list_source_batches(Bank(spark, source_dir))
    for batches_to_load in (batches[:-1], batches):
        run_loads(warehouse, batches_to_load)
        compact_facts(warehouse)
    run_loads(warehouse, batches)
    return compute_monthly_control_totals(warehouse.facts.read())


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a new warehouse and return the control totals of its nine published relations."""
    target = Warehouse.scratch(spark)
    return build_warehouse(spark, source_dir, target.root, prefix=target.prefix)


def client_financial_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the risk mart: income trend, lifetime totals, anomaly flag and keywords per client."""
    return refresh_mart(build_scratch_warehouse(Bank(spark, source_dir)))


def mart_refresh_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extracts, refresh the mart and return the clients whose risk profile changed."""
    bank = Bank(spark, source_dir)
    warehouse = build_scratch_warehouse(bank)
    previous_profile = refresh_mart(warehouse)
    publish_reports(warehouse)
    run_loads(warehouse, list_extract_batches(bank))
    return find_profile_changes(previous_profile, refresh_mart(warehouse))


def monthly_summary_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly cash-flow totals, updated by merging in the new facts after each run."""
    warehouse = Warehouse.scratch(spark)
    turnover_table = get_turnover_table(spark, warehouse.path(MART, "monthly_turnover"))
    batches = list_source_batches(Bank(spark, source_dir))
    run_loads(
        warehouse, batches, after_each=lambda: merge_new_runs(warehouse, turnover_table)
    )
    return build_cashflow_report(
        turnover_table.read(), "last_run_no"
    ).withColumnRenamed("client_id", "client_id_nk")
