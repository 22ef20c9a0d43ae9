"""Group alerts from all payment rules into per-client cases and persist them with evidence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, when

from riskmart.functions.clock import interval_sql
from riskmart.monitoring.anomalies import with_client_mean
from riskmart.monitoring.patterns import pass_throughs, split_payments
from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.review.verdicts import parse_review_verdicts
from riskmart.runtime import materialize, scratch_scope
from riskmart.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, Relation
from riskmart.sources.tables import SnapshotTable

RULES = ("anomaly", "pass_through", "split")
CASE_GAP = timedelta(days=30)

_CASE_KEY = ["client_id", "opened_at"]

CASE_EVIDENCE = Relation(
    "case_evidence",
    {
        "transaction_id": "bigint",
        "rule": "string",
        "client_id": "bigint",
        "opened_at": "timestamp_ntz",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
    },
)

MONITORING_CASES = Relation(
    "monitoring_cases",
    {
        "client_id": "bigint",
        "opened_at": "timestamp_ntz",
        "last_alert_at": "timestamp_ntz",
        "payments": "bigint",
        "alerted_amount": MONEY_TOTAL_TYPE,
        **{f"{rule}_alerts": "bigint" for rule in RULES},
        "review_id": "bigint",
        "verdict": "string",
    },
)


def find_alerted_payments(facts: DataFrame) -> DataFrame:
    """Return payments that raise an alert, each with the list of ``rules`` it triggered."""
    alerts = (
        with_client_mean(facts, facts).filter("anomalous"),
        pass_throughs(facts).withColumnRenamed("outcome_id", "transaction_id"),
        split_payments(facts),
    )
    triggered_rules = (
        union_all(
            df.selectExpr("transaction_id", f"'{rule}' AS rule")
            for rule, df in zip(RULES, alerts)
        )
        .groupBy("transaction_id")
        .agg(expr("collect_list(rule) AS rules"))
    )
    payments = facts.select("transaction_id", "client_id", "transaction_date", "amount")
    return payments.join(triggered_rules, "transaction_id")


def assign_cases(payments: DataFrame) -> DataFrame:
    """Sessionize each client's payments into cases, adding the case start time as ``opened_at``.

    A gap longer than ``CASE_GAP`` opens a new case. Same-day payments share a case, so the window
    runs over daily aggregates, which limits each window partition to one row per calendar day.
    """
    payments_with_day = payments.withColumn(
        "day", expr("CAST(transaction_date AS date)")
    )
    client_window = Window.partitionBy("client_id").orderBy("day")
    continues_case = col("first") <= lag("last").over(client_window) + expr(
        interval_sql(CASE_GAP)
    )
    case_days = (
        payments_with_day.groupBy("client_id", "day")
        .agg(
            expr("min(transaction_date) AS first"),
            expr("max(transaction_date) AS last"),
        )
        .withColumn("opening", when(continues_case, None).otherwise(col("first")))
        .select(
            "client_id", "day", F.max("opening").over(client_window).alias("opened_at")
        )
    )
    return skew_join(
        payments_with_day, case_days, ["client_id", "day"], spread="transaction_id"
    ).drop("day")


def summarise_cases(evidence: DataFrame) -> DataFrame:
    """Return each case's last alert time, payment count, total amount and alert count per rule."""
    return (
        evidence.groupBy(*_CASE_KEY, "transaction_id", "transaction_date", "amount")
        .agg(*(expr(f"count_if(rule = '{rule}') AS {rule}") for rule in RULES))
        .groupBy(*_CASE_KEY)
        .agg(
            expr("max(transaction_date) AS last_alert_at"),
            expr("count(*) AS payments"),
            expr("sum(amount) AS alerted_amount"),
            *(F.sum(rule).alias(f"{rule}_alerts") for rule in RULES),
        )
    )


def with_review(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the client's first conclusive review at or after each case's last alert, if any.

    A client's cases are more than ``CASE_GAP`` apart, which bounds the join fan-out per review.
    """
    conclusive_reviews = parse_review_verdicts(reviews).filter("verdict != 'UNCLEAR'")
    first_reviews = (
        skew_join(
            conclusive_reviews,
            cases.select(*_CASE_KEY, "last_alert_at"),
            "client_id",
            spread="review_id",
        )
        .filter("reviewed_at >= last_alert_at")
        .groupBy(*_CASE_KEY)
        .agg(expr("min(struct(reviewed_at, review_id, verdict)) AS review"))
    )
    return cases.join(
        first_reviews.select(*_CASE_KEY, "review.review_id", "review.verdict"),
        _CASE_KEY,
        "left",
    )


class CaseStore:
    """Snapshot tables for ``cases`` and their ``evidence`` (one row per alert) in a directory."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.evidence = SnapshotTable(
            spark, f"{base_dir}/{CASE_EVIDENCE.name}", CASE_EVIDENCE
        )
        self.cases = SnapshotTable(
            spark, f"{base_dir}/{MONITORING_CASES.name}", MONITORING_CASES
        )

    def refresh(self, facts: DataFrame, reviews: DataFrame) -> DataFrame:
        """Run the rules, overwrite both tables and return the cases.

        This is a full refresh: a new payment changes its client's mean and may invalidate alerts.
        """
        with scratch_scope(facts.sparkSession):
            payments = materialize(find_alerted_payments(materialize(facts)))
            self.evidence.replace(
                assign_cases(payments).withColumn("rule", explode("rules"))
            )
            cases = materialize(summarise_cases(self.evidence.read()))
            self.cases.replace(with_review(cases, reviews))
        return self.cases.read()
