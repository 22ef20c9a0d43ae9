"""Money flow and risk propagation through the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.monitoring.anomalies import aggregate_client_amounts, with_client_mean
from riskmart.network.transfers import build_payment_edges, transfers
from riskmart.operators import graph
from riskmart.runtime import materialize, self_cleaning


@self_cleaning
def flow_ranks(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute each client's amount-weighted PageRank, with its payer and payee counts."""
    edges = build_payment_edges(facts.filter("amount > 0"), clients)
    degrees = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (node, pays)")
        .groupBy("node")
        .agg(expr("count_if(NOT pays) AS payers"), expr("count_if(pays) AS payees"))
    )
    return (
        graph.page_rank(clients.selectExpr("client_id AS node"), edges)
        .join(degrees, "node", "left")
        .fillna({"payers": 0, "payees": 0})
        .withColumnRenamed("node", "client_id")
    )


@self_cleaning
def hops_from_flagged(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return clients reachable from flagged clients, with the nearest one and its hop distance."""
    seeds = (
        aggregate_client_amounts(facts)
        .filter("flagged")
        .selectExpr(
            "client_id AS node", "struct(0 AS hops, client_id AS origin) AS value"
        )
    )
    message_sql = "struct(value.hops + 1 AS hops, value.origin AS origin)"
    return graph.propagate_minimum(
        seeds, build_payment_edges(facts, clients), message_sql
    ).selectExpr(
        "node AS client_id", "value.hops", "value.origin AS nearest_flagged_id"
    )


@self_cleaning
def first_suspect_receipts(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the earliest suspect transfer for each client that received one.

    A transfer is suspect if it is anomalous for its payer or is sent after the payer received a
    suspect transfer. Only the earliest receipt matters, so the state is one row per client.
    """
    edges = materialize(
        with_client_mean(
            transfers(facts.filter("amount > 0"), clients), facts
        ).selectExpr(
            "client_id AS src",
            "counterparty_id AS dst",
            "anomalous",
            """struct(transaction_date AS reached_at, transaction_id,
                      client_id AS from_client_id, amount) AS transfer""",
        )
    )
    seeds = edges.filter("anomalous").selectExpr("dst AS node", "transfer AS value")
    message_sql = "IF(transfer.reached_at > value.reached_at, transfer, NULL)"
    return graph.propagate_minimum(
        seeds, edges.filter("NOT anomalous"), message_sql
    ).selectExpr("node AS client_id", "value.*")
