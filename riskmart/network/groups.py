"""Client grouping by connected components, k-cores, communities and counterparty similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from riskmart.functions.money import share, total
from riskmart.monitoring.anomalies import aggregate_client_amounts
from riskmart.network.transfers import build_payment_edges
from riskmart.operators import graph
from riskmart.operators.joins import skew_join
from riskmart.operators.similarity import find_similar_sets
from riskmart.runtime import materialize, self_cleaning


def _with_group(clients: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Map each client to its group from ``(node, group)`` rows, defaulting to its own id."""
    return (
        clients.select("client_id")
        .join(groups.toDF("client_id", group_col), "client_id", "left")
        .withColumn(group_col, coalesce(group_col, "client_id"))
    )


def _with_endpoint_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``src_group`` and ``dst_group`` from ``(node, group)`` rows."""
    for endpoint in ("src", "dst"):
        edges = graph.join_node_attributes(
            edges, endpoint, groups.toDF("node", f"{endpoint}_group")
        )
    return edges


@self_cleaning
def linked_groups(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each client's connected component, with its size and flagged client count."""
    components = graph.connected_components(build_payment_edges(facts, clients))
    members = materialize(
        _with_group(clients, components, "group_id")
        .join(aggregate_client_amounts(facts), "client_id", "left")
        .select("client_id", "group_id", "flagged")
    )
    group_stats = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("count_if(flagged) AS flagged_in_group")
    )
    return skew_join(members, group_stats, "group_id", spread="client_id").select(
        "client_id", *group_stats.columns
    )


@self_cleaning
def circles(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Find strongly connected components, with the total each client paid to other members."""
    edges = build_payment_edges(facts, clients)
    members = materialize(graph.strongly_connected_components(edges))
    internal_totals = (
        _with_endpoint_groups(edges, members.select("node", "component"))
        .filter("src_group = dst_group")
        .groupBy(expr("src AS node"))
        .agg(total("weight").alias("paid_inside"))
    )
    return members.join(internal_totals, "node").selectExpr(
        "node AS client_id",
        "component AS circle_id",
        "size AS circle_size",
        "paid_inside",
    )


@self_cleaning
def trading_cores(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the degree and k-core number of each client with at least one trading partner."""
    return graph.core_numbers(build_payment_edges(facts, clients)).selectExpr(
        "node AS client_id", "degree AS partners", "CAST(core AS int) AS core_number"
    )


@self_cleaning
def communities(
    facts: DataFrame, clients: DataFrame, min_inner_share: float = 0.8
) -> DataFrame:
    """Assign clients to communities whose internal share of volume is at least ``min_inner_share``.

    Volume is the sum of positive amounts paid to and received from other clients. ``inner_share``
    is the community's actual share, or null for a client that trades with no other client.
    """
    edges = build_payment_edges(facts.filter("amount > 0"), clients)
    clusters = graph.affinity_clusters(edges, min_inner_share).select("node", "cluster")
    community_edges = _with_endpoint_groups(edges, clusters).selectExpr(
        "src_group AS src", "dst_group AS dst", "weight"
    )
    inner_shares = (
        graph.symmetrize_edges(community_edges)
        .groupBy(expr("src AS community_id"))
        .agg(share("sum(IF(src = dst, weight, 0))", "sum(weight)").alias("inner_share"))
    )
    members = materialize(_with_group(clients, clusters, "community_id"))
    community_stats = (
        members.groupBy("community_id")
        .agg(expr("count(*) AS community_size"))
        .join(inner_shares, "community_id", "left")
    )
    return skew_join(
        members,
        community_stats,
        "community_id",
        spread="client_id",
        no_larger_than=members,
    ).select("client_id", *community_stats.columns)


@self_cleaning
def lookalikes(
    facts: DataFrame, threshold: Fraction = Fraction(2, 5), min_counterparties: int = 5
) -> DataFrame:
    """Find all client pairs whose counterparty sets have a similarity of at least ``threshold``."""
    client_counterparties = (
        facts.filter("counterparty_inn IS NOT NULL")
        .selectExpr("client_id AS set_id", "counterparty_inn AS item")
        .distinct()
    )
    return find_similar_sets(
        client_counterparties, threshold, min_counterparties
    ).withColumnsRenamed({"set_a": "client_a", "set_b": "client_b"})
