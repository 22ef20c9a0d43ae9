"""Entry points for payment-network analyses over a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.network import exposure, groups
from riskmart.sources.bank import Bank


def _load_facts_and_clients(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    bank = Bank(spark, source_dir)
    return bank.facts("counterparty_inn"), bank.clients


def linked_client_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group clients into connected components, with each component's flagged client count."""
    return groups.linked_groups(*_load_facts_and_clients(spark, source_dir))


def circular_flow_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strongly connected components, in which funds can cycle back to the sender."""
    return groups.circles(*_load_facts_and_clients(spark, source_dir))


def dense_trading_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the k-core number of each client in the payment graph."""
    return groups.trading_cores(*_load_facts_and_clients(spark, source_dir))


def trading_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect communities of clients that trade mostly among themselves, for joint review."""
    return groups.communities(*_load_facts_and_clients(spark, source_dir))


def approx_similar_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find client pairs with similar counterparty sets, a sign of undisclosed common control."""
    return groups.lookalikes(Bank(spark, source_dir).facts("counterparty_inn"))


def payment_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each client's amount-weighted PageRank in the payment graph."""
    return exposure.flow_ranks(*_load_facts_and_clients(spark, source_dir))


def risk_exposure_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each client's hop distance from the nearest upstream flagged client."""
    return exposure.hops_from_flagged(*_load_facts_and_clients(spark, source_dir))


def money_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace anomalous transfers forward in time and return when each client was first reached."""
    return exposure.first_suspect_receipts(*_load_facts_and_clients(spark, source_dir))
