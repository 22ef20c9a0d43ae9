"""Test graph algorithms against reference implementations on hubs, long chains and the payment network."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter

from riskmart.network import queries
from riskmart.operators import graph
from riskmart.runtime import setting
from tests.support import get_expected_rows, records, collect_tuples


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def compute_shortest_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def to_undirected_edges(edges):
    return [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]


def compute_core_numbers(edges):
    """Core numbers by removing a node of the lowest degree, again and again."""
    adjacency = build_adjacency_list(to_undirected_edges(edges))
    cores = {}
    k = 0
    while adjacency:
        node = min(adjacency, key=lambda n: len(adjacency[n]))
        cores[node] = k = max(k, len(adjacency[node]))
        for neighbour in adjacency.pop(node):
            adjacency[neighbour].discard(node)
    return cores


@pytest.fixture(scope="module")
def edges():
    """Build a long chain into a long cycle, a hub, a clique, a self-loop and random edges, with random IDs."""
    rng = random.Random(4)
    ids = rng.sample(range(-(2**61), 2**61), 400)
    return [
        *pairwise(ids[:200]),
        (ids[199], ids[60]),
        *((ids[200], leaf) for leaf in ids[201:300]),
        (ids[250], ids[200]),
        *combinations(ids[300:306], 2),
        (ids[310], ids[310]),
        *((rng.choice(ids[305:]), rng.choice(ids[305:])) for _ in range(140)),
    ]


@pytest.fixture(scope="module")
def edge_frame(spark, edges):
    return spark.createDataFrame(edges + edges[:20], "src bigint, dst bigint")


def test_connected_components(edges, edge_frame):
    adjacency = build_adjacency_list(to_undirected_edges(edges))
    nodes = {node for edge in edges for node in edge}
    expected = {
        node: min(compute_shortest_distances(adjacency, node)) for node in nodes
    }
    assert dict(collect_tuples(graph.connected_components(edge_frame))) == expected


def test_strongly_connected_components(edges, edge_frame):
    adjacency = build_adjacency_list(edges)
    reachable = {
        node: compute_shortest_distances(adjacency, node)
        for edge in edges
        for node in edge
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert collect_tuples(graph.strongly_connected_components(edge_frame)) == sorted(
        expected
    )


def test_core_numbers(edges, edge_frame):
    assert dict(
        collect_tuples(graph.core_numbers(edge_frame), "node", "core")
    ) == compute_core_numbers(edges)


def test_propagate_minimum_converges_without_broadcast_joins(spark, no_broadcast):
    chain_df = spark.range(12).selectExpr("id AS src", "id + 1 AS dst")
    seeds_df = spark.createDataFrame([(0, 0), (3, 100)], "node bigint, value int")
    assert collect_tuples(graph.propagate_minimum(seeds_df, chain_df, "value + 1")) == [
        (n, n) for n in range(13)
    ]


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        counts.append(dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def test_converged_nodes_are_not_rewritten_on_every_iteration(spark, rows_written):
    chain_edges = list(pairwise(range(-16, 0)))
    num_leaves = 20_000
    star_df = spark.range(1, num_leaves + 1).selectExpr("0L AS src", "id AS dst")
    edges = star_df.union(spark.createDataFrame(chain_edges, star_df.schema))
    seeds_df = spark.createDataFrame([(-16, 0), (0, 0)], "node bigint, value int")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        hops = dict(
            collect_tuples(graph.propagate_minimum(seeds_df, edges, "value + 1"))
        )
        cores = collect_tuples(graph.core_numbers(edges), "core")
    assert hops == {
        n: n + 16 if n < 0 else min(n, 1) for n in range(-16, num_leaves + 1)
    }
    assert cores == [(1,)] * len(hops)
    # Each algorithm writes its full state before and after traversing the chain; one also writes its edges.
    assert sum(count > 100 for count in rows_written) <= 6 < len(rows_written) / 4


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward, samples):
    """Return the dataset path, disabling broadcasts for the sample so joins run as on a cluster."""
    if request.param == "awkward":
        return awkward.folder
    request.getfixturevalue("no_broadcast")
    return str(samples / request.param)


def get_expected_money_flows(folder):
    flows = Counter()
    for transfer in get_expected_rows(folder, "transfers"):
        if transfer["amount"] > 0:
            flows[transfer["payer"], transfer["payee"]] += float(transfer["amount"])
    return flows


def get_expected_payment_edges(folder):
    return {
        (transfer["payer"], transfer["payee"])
        for transfer in get_expected_rows(folder, "transfers")
    }


def test_trading_cores(spark, folder):
    edges = get_expected_payment_edges(folder)
    adjacency = build_adjacency_list(to_undirected_edges(edges))
    expected = [
        (node, len(adjacency[node]), core)
        for node, core in compute_core_numbers(edges).items()
    ]
    assert collect_tuples(queries.dense_trading_core(spark, folder)) == sorted(expected)


def test_hops_from_flagged_clients(spark, folder):
    adjacency = build_adjacency_list(get_expected_payment_edges(folder))
    nearest = {}
    for profile in get_expected_rows(folder, "top_anomaly_clients"):
        source = profile["client_id_nk"]
        for node, hops in compute_shortest_distances(adjacency, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    expected = sorted(
        (node, *hops_and_source) for node, hops_and_source in nearest.items()
    )
    assert collect_tuples(queries.risk_exposure_hops(spark, folder)) == expected


def test_pagerank_matches_linear_system_solution(spark, folder):
    rows = records(queries.payment_network_rank(spark, folder))
    flows = get_expected_money_flows(folder)
    client_index = {row["client_id"]: n for n, row in enumerate(rows)}
    num_clients = len(rows)
    assert num_clients == len(get_expected_rows(folder, "client_financial_profile"))

    transition_matrix = np.zeros((num_clients, num_clients))
    for (payer, payee), amount in flows.items():
        transition_matrix[client_index[payee], client_index[payer]] = amount
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_clients) - 0.85 * transition_matrix,
        np.full(num_clients, 0.15 / num_clients),
    )

    scores = [row["score"] for row in rows]
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)
    for row in rows:
        assert row["payees"] == sum(payer == row["client_id"] for payer, _ in flows)
        assert row["payers"] == sum(payee == row["client_id"] for _, payee in flows)


def test_most_payment_volume_is_intra_community(spark, folder):
    rows = records(queries.trading_communities(spark, folder))
    community_by_client = {row["client_id"]: row["community_id"] for row in rows}
    assert (
        len(rows)
        == len(community_by_client)
        == len(get_expected_rows(folder, "client_financial_profile"))
    )

    internal_volume = Counter()
    total_volume = Counter()
    for edge, amount in get_expected_money_flows(folder).items():
        for node in edge:
            total_volume[community_by_client[node]] += amount
            internal_volume[community_by_client[node]] += amount * (
                community_by_client[edge[0]] == community_by_client[edge[1]]
            )
    assert len(total_volume) > 2

    for row in rows:
        community_id = row["community_id"]
        members = [
            member
            for member in community_by_client
            if community_by_client[member] == community_id
        ]
        assert (community_id, row["community_size"]) == (min(members), len(members))
        if community_id in total_volume:
            assert row["inner_share"] == pytest.approx(
                internal_volume[community_id] / total_volume[community_id]
            )
            assert row["inner_share"] >= 0.8
        else:
            assert (row["community_size"], row["inner_share"]) == (1, None)
