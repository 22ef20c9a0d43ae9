"""Detection and analysis of payments that are anomalously large for their client."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    desc_nulls_first,
    explode,
    explode_outer,
    expr,
    lit,
)

from riskmart.functions.money import as_total, share, total
from riskmart.functions.risk import (
    ANOMALY_FACTOR,
    exceeds_mean,
    is_risky,
    ratio_to_mean,
)
from riskmart.functions.text import normalize_nfc, words
from riskmart.operators.joins import null_safe_join, skew_join
from riskmart.operators.ordered import lower_median, top_n_per_group
from riskmart.operators.rows import union_all
from riskmart.runtime import materialize, self_cleaning

SWEEP_FACTORS = (3, 5, 10, 20, 50, 100)
MIN_TERM_LENGTH = 3


def aggregate_client_amounts(facts: DataFrame) -> DataFrame:
    """Return each client's total amount, payment count and anomaly flag (``flagged``)."""
    return facts.groupBy("client_id").agg(
        expr("sum(amount) AS client_total"),
        expr("count(*) AS client_payments"),
        exceeds_mean("max(amount)", "sum(amount)", "count(*)").alias("flagged"),
    )


def with_client_mean(payments: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``aggregate_client_amounts(facts)`` and an ``anomalous`` flag to a subset of ``facts``."""
    return skew_join(
        payments, aggregate_client_amounts(facts), "client_id", spread="transaction_id"
    ).withColumn("anomalous", exceeds_mean("amount", "client_total", "client_payments"))


def find_anomalous_payments(facts: DataFrame) -> DataFrame:
    """Return anomalous payments with the ratio of each amount to the client's mean."""
    return (
        with_client_mean(facts, facts)
        .filter("anomalous")
        .select(
            "transaction_id",
            "client_id",
            "transaction_date",
            "transaction_type",
            "amount",
            "description",
            "counterparty_inn",
            ratio_to_mean("amount", "client_total", "client_payments").alias(
                "anomaly_ratio"
            ),
        )
    )


def sweep_anomaly_thresholds(
    facts: DataFrame, clients: DataFrame, factors: Sequence[int] = SWEEP_FACTORS
) -> DataFrame:
    """Summarise the clients, payments and amount flagged as anomalous, by industry and factor."""
    exploded_factors = explode(lit(list(factors)))
    flagged = (
        with_client_mean(facts, facts)
        .withColumn("factor", exploded_factors)
        .filter(exceeds_mean("amount", "client_total", "client_payments", "factor"))
        .groupBy("client_id", "factor")
        .agg(expr("count(*) AS payments"), expr("sum(amount) AS amount"))
        .join(clients.select("client_id", "industry"), "client_id")
    )
    client_counts = clients.groupBy("industry").agg(expr("count(*) AS clients"))
    return (
        union_all([client_counts.withColumn("factor", exploded_factors), flagged])
        .groupBy("industry", "factor")
        .agg(
            expr("sum(clients) AS client_count"),
            expr("count(client_id) AS flagged_clients"),
            expr("coalesce(sum(payments), 0) AS flagged_payments"),
            total("amount").alias("flagged_amount"),
        )
    )


@self_cleaning
def median_outliers(facts: DataFrame, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Find payments over ``factor`` median absolute deviations above the client's exact median.

    A few large payments can inflate the mean and mask each other; the median is robust to this.
    """
    amounts = materialize(facts.select("transaction_id", "client_id", "amount"))
    medians = materialize(
        lower_median(amounts, ["client_id"], "amount", "median_amount")
    )
    amounts_with_median = skew_join(
        amounts, medians, "client_id", spread="transaction_id"
    )
    deviations = lower_median(
        amounts_with_median, ["client_id"], "abs(amount - median_amount)", "deviation"
    )
    client_stats = medians.join(deviations.filter("deviation > 0"), "client_id")
    return (
        skew_join(
            amounts,
            client_stats,
            "client_id",
            spread="transaction_id",
            no_larger_than=medians,
        )
        .filter(f"amount - median_amount > {factor} * deviation")
        .select(
            "transaction_id",
            "client_id",
            "amount",
            "median_amount",
            as_total("deviation").alias("median_deviation"),
            share("amount - median_amount", "deviation").alias("score"),
        )
    )


def build_review_queue(
    client_metrics: DataFrame, clients: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` risky clients per industry, ranked by max-to-mean payment ratio."""
    risky_clients = (
        client_metrics.filter(is_risky())
        .join(clients, "client_id")
        .select(
            "industry",
            "client_id",
            "max_single_tx",
            ratio_to_mean("max_single_tx", "total_amount", "total_transactions").alias(
                "anomaly_ratio"
            ),
        )
    )
    risky_clients = materialize(risky_clients)
    order_by = [desc_nulls_first("anomaly_ratio"), "client_id"]
    queue = top_n_per_group(risky_clients, ["industry"], order_by, top_n, "queue_rank")
    risky_counts = risky_clients.groupBy("industry").agg(
        expr("count(*) AS risky_in_industry")
    )
    return null_safe_join(queue, risky_counts, ["industry"]).select(
        "industry",
        "queue_rank",
        "client_id",
        "max_single_tx",
        "anomaly_ratio",
        "risky_in_industry",
    )


def compute_anomaly_term_lift(facts: DataFrame) -> DataFrame:
    """Compute the lift over the overall anomaly rate for each term used in anomalous payments.

    Identical descriptions are aggregated before tokenization.
    """
    description_counts = (
        with_client_mean(facts, facts)
        .groupBy(expr("coalesce(description, '') AS text"))
        .agg(expr("count_if(anomalous) AS anomalous"), expr("count(*) AS uses"))
    )
    # Add an empty sentinel term to every description so that its row holds the overall counts.
    terms = array_union(words(normalize_nfc("text"), MIN_TERM_LENGTH), lit([""]))
    term_counts = materialize(
        description_counts.withColumn("term", explode_outer(terms))
        .groupBy("term")
        .agg(expr("sum(anomalous) AS anomalous_facts"), expr("sum(uses) AS all_facts"))
        .filter("anomalous_facts > 0")
    )
    anomaly_rate = expr("anomalous_facts / all_facts")
    overall_rate = term_counts.filter("term = ''").agg(F.max(anomaly_rate)).scalar()
    return term_counts.filter("term != ''").withColumn(
        "lift", anomaly_rate / overall_rate
    )
