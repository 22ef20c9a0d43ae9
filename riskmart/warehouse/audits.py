"""Audit facts against the source for missing, corrected and late-arriving payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.clock import month_start, year_and_month
from riskmart.functions.money import INCOME, OUTCOME, total
from riskmart.operators.joins import null_safe_join
from riskmart.operators.rows import get_latest_records

# Maps each source column to the expression a fact stores. Differences are reported in this order.
_COMPARED_COLUMNS = {
    "account_id": "account_id",
    "amount": "amount",
    "description": "description",
    "transaction_date": "CAST(transaction_date AS date)",
    "transaction_type": "transaction_type",
}


def reconcile(resolved: DataFrame) -> DataFrame:
    """Return counts and sums of source, loaded and missing payments per month and currency.

    Results are grouped by currency because facts store foreign currency amounts unconverted.
    """
    conditions = {"source": "true", "loaded": "NOT rejected", "missing": "rejected"}
    measures = []
    for prefix, condition in conditions.items():
        measures.append(F.expr(f"count_if({condition}) AS {prefix}_count"))
        measures.append(total(f"IF({condition}, amount, 0)").alias(f"{prefix}_amount"))
    return resolved.groupBy(*year_and_month("transaction_date"), "currency").agg(
        *measures
    )


def compute_monthly_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly control totals for the stored facts.

    Clients are counted separately because two distinct counts in one aggregation triple its input.
    """
    clients = facts.groupBy("month_start").agg(
        F.expr("count(DISTINCT client_sk) AS client_count")
    )
    totals = (
        facts.groupBy("month_start", "run_no")
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("sum(amount_rub) AS amount"),
            F.expr("sum(length(description)) AS characters"),
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(facts) AS fact_count"),
            total("amount").alias("amount_total"),
            F.expr("coalesce(sum(characters), 0) AS description_length"),
            F.expr("count(run_no) AS run_count"),
            F.expr("max(run_no) AS last_run_no"),
        )
    )
    return null_safe_join(totals, clients, ["month_start"]).select(
        "month_start", "fact_count", "client_count", *totals.columns[2:]
    )


def find_stale_facts(facts: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return facts that differ from their latest extracted version, with the changed columns."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in _COMPARED_COLUMNS.items())
    loaded = facts.selectExpr(
        "transaction_id", "client_id", f"struct({fields}) AS loaded"
    )
    resent = extracts.selectExpr(
        "transaction_id", "extracted_at", f"struct({fields}) AS resent"
    )
    diff_exprs = ", ".join(
        f"IF(loaded.{name} <=> resent.{name}, NULL, '{name}')"
        for name in _COMPARED_COLUMNS
    )
    return (
        loaded.join(
            get_latest_records(resent, ["transaction_id"], "extracted_at"),
            "transaction_id",
        )
        .selectExpr(
            "transaction_id",
            "client_id",
            "extracted_at",
            f"concat_ws(',', {diff_exprs}) AS changed_columns",
            "loaded.amount AS loaded_amount",
            "resent.amount AS current_amount",
        )
        .filter("changed_columns != ''")
    )


def compute_restatements(facts: DataFrame) -> DataFrame:
    """Aggregate late-arriving facts by extract and the prior month they restate.

    ``facts`` holds payments with their ``client_id`` and the ``extracted_at`` of their load run.
    """
    month = month_start("transaction_date")
    return (
        facts.filter(month < month_start("extracted_at"))
        .groupBy("extracted_at", month.alias("month_start"))
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("count(DISTINCT client_id) AS clients"),
            total(INCOME).alias("added_income"),
            total(OUTCOME).alias("added_outcome"),
            F.expr("max(datediff(extracted_at, transaction_date)) AS max_delay_days"),
        )
    )
