"""Parsing of yes/no verdicts from free-text review replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from riskmart.functions.text import reason, verdict
from riskmart.monitoring.anomalies import aggregate_client_amounts


def parse_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Parse each review's reply into a ``verdict`` and deduplicate the result."""
    parsed_verdict = verdict("reply").alias("verdict")
    return reviews.select(
        "review_id", "client_id", "reviewed_at", parsed_verdict
    ).distinct()


def summarize_verdicts_by_client(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Return verdict counts, the latest YES/NO verdict and the anomaly flag per reviewed client."""
    verdict_summary = (
        parse_review_verdicts(reviews)
        .groupBy("client_id")
        .agg(
            expr("count_if(verdict = 'YES') AS yes_count"),
            expr("count_if(verdict = 'NO') AS no_count"),
            expr("count_if(verdict = 'UNCLEAR') AS unclear_count"),
            expr("""max_by(verdict, struct(reviewed_at, review_id))
                   FILTER (WHERE verdict != 'UNCLEAR')""").alias("latest_verdict"),
        )
    )
    anomaly_flags = aggregate_client_amounts(facts).selectExpr(
        "client_id", "CAST(flagged AS int) AS has_anomaly_tx"
    )
    return verdict_summary.join(anomaly_flags, "client_id", "left").fillna(
        {"has_anomaly_tx": 0}
    )


def parse_model_outcomes(outcomes: DataFrame) -> DataFrame:
    """Parse replies into a verdict (YES, NO or UNCLEAR) and reason, both null for failed calls."""
    return outcomes.select(
        "client_id_nk",
        "company_name",
        "model",
        "status",
        when(expr("status = 'OK'"), verdict("reply")).alias("verdict"),
        reason("reply").alias("reason"),
        "reply",
        "error",
    )
