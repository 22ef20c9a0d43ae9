"""Entry points for risk features and reviews over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.review.chat import ChatModel, DryRunModel
from riskmart.review.features import summarize_portfolio, with_risk_features
from riskmart.review.inference import review_flagged, review_shortlist
from riskmart.review.verdicts import summarize_verdicts_by_client
from riskmart.sources.bank import Bank
from riskmart.warehouse.mart import (
    preview_profiles,
    build_scratch_mart,
    with_client_metrics,
)

_DRY_RUN_MODEL = DryRunModel()
_SMALL_CONTEXT_DRY_RUN_MODEL = DryRunModel(max_prompt_length=4000)


def risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return client profiles with nulls filled, the trend encoded and risky clients flagged."""
    return with_risk_features(preview_profiles(Bank(spark, source_dir)))


def portfolio_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime income, client count and risky client count per industry."""
    bank = Bank(spark, source_dir)
    return summarize_portfolio(with_client_metrics(bank.clients, bank.facts()))


def risk_review(
    spark: SparkSession, source_dir: str, model: ChatModel = _DRY_RUN_MODEL
) -> DataFrame:
    """Return the messages and raw model replies for a shortlist of three flagged clients."""
    return review_shortlist(build_scratch_mart(Bank(spark, source_dir)), model).select(
        "client_id_nk",
        "company_name",
        "income_trend_label",
        "system_message",
        "prompt",
        "reply",
    )


def batch_review(
    spark: SparkSession,
    source_dir: str,
    model: ChatModel = _SMALL_CONTEXT_DRY_RUN_MODEL,
) -> DataFrame:
    """Review every flagged client and return the stored model reply or error for each."""
    return review_flagged(build_scratch_mart(Bank(spark, source_dir)), model).select(
        "client_id_nk", "is_risky_client", "prompt", "status", "reply", "error"
    )


def review_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize past review verdicts per client, along with the client's anomaly flag."""
    bank = Bank(spark, source_dir)
    return summarize_verdicts_by_client(bank.read("past_reviews"), bank.facts())
