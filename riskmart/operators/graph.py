"""Graph algorithms over a DataFrame of edges with ``src`` and ``dst`` columns.

All algorithms iterate until convergence; there is no limit on path length. A step is one join and
one aggregation: ``skew_join`` handles skew from a hub's outgoing edges, and partial aggregation
handles skew from its incoming edges. A pass runs several steps as one query, which shuffles the
edges only once, and then checkpoints the state to shared storage. Once the frontier of a large
graph is sparse, steps visit only the neighbours of changed nodes and write only the updates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit

from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.runtime import (
    IterationCheckpointer,
    can_broadcast,
    materialize,
    scratch_scope,
    self_cleaning,
)

STEPS_PER_PASS = 4
RANK_STEPS_PER_PASS = 9

# The frontier is sparse when the graph has at least this many edges per changed node.
EDGES_PER_SPARSE_CHANGE = 32

Lookup = Callable[[DataFrame], DataFrame]


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with ``src`` and ``dst`` swapped."""
    return edges.selectExpr("dst AS src", "src AS dst", "* EXCEPT (src, dst)")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.unionByName(reverse_edges(edges))


def join_node_attributes(
    edges: DataFrame, endpoint: str, nodes: DataFrame
) -> DataFrame:
    """Join ``nodes``, keyed by ``node``, to the edges on their ``src`` or ``dst`` endpoint."""
    spread = ", ".join(name for name in edges.columns if name != endpoint)
    return skew_join(
        edges, nodes.withColumnRenamed("node", endpoint), endpoint, spread=spread
    )


def _make_edge_joiner(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins node states to their outgoing edges.

    Edges within the broadcast threshold are broadcast once per pass instead of being shuffled.
    """
    edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    if can_broadcast(edges):
        return lambda nodes: nodes.join(broadcast(edges), expr("node = src"))
    return lambda nodes: join_node_attributes(edges, "src", nodes)


def _get_sparse_frontier_limit(edges: DataFrame) -> int:
    """Return the maximum frontier size for sparse updates, or 0 if the edges can be broadcast."""
    return 0 if can_broadcast(edges) else edges.count() // EDGES_PER_SPARSE_CHANGE


def _aggregate_min_states(states: list[DataFrame]) -> DataFrame:
    """Return each node's minimum ``value``, marked ``pending`` unless the node already had it."""
    min_states = (
        union_all(states)
        .groupBy("node")
        .agg(expr("min(struct(value, pending)) AS best"))
    )
    return min_states.select("node", "best.*")


def _propagate_sparse_updates(
    state: DataFrame,
    compute_candidates: Callable[[DataFrame, Lookup], DataFrame],
    sparse_limit: int,
) -> DataFrame:
    """Propagate ``pending`` values step by step until none remain or too many nodes have changed.

    ``compute_candidates`` takes the changed nodes and a lookup of current values, and returns
    candidate values. The full state and the edges are scanned only for the affected nodes, and each
    step writes only the nodes that have changed since this call began.
    """
    not_pending = lit(False).alias("pending")
    base, delta, checkpointer = (
        state.select("node", "value", not_pending),
        state.filter("pending"),
        IterationCheckpointer(),
    )

    def lookup_values(nodes: DataFrame) -> DataFrame:
        all_values = base.unionByName(delta.select("node", "value", not_pending))
        return _aggregate_min_states([all_values.join(nodes, "node", "left_semi")])

    delta = checkpointer.save(delta)
    while True:
        with scratch_scope(state.sparkSession):
            frontier = delta.filter("pending").drop("pending")
            candidates = materialize(compute_candidates(frontier, lookup_values))
            pending_candidates = candidates.withColumn("pending", lit(True))
            updates = _aggregate_min_states(
                [pending_candidates, lookup_values(candidates)]
            ).filter("pending")
            delta = checkpointer.save(
                _aggregate_min_states(
                    [updates, delta.select("node", "value", not_pending)]
                )
            )
        pending_count, changed_count = delta.selectExpr(
            "count_if(pending)", "count(*)"
        ).first()
        if not pending_count or changed_count > 4 * sparse_limit:
            return _aggregate_min_states([base, delta])


def propagate_minimum(
    seeds: DataFrame,
    edges: DataFrame,
    message_sql: str = "value",
    shortcuts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each ``node``'s minimum ``value`` over its seeds and the messages it receives.

    ``message_sql`` is a SQL expression over an edge and the ``value`` at its source; null sends no
    message. It must never be below that value and must be monotonically non-decreasing in it. Only
    nodes that have just improved send messages. ``shortcuts`` derives extra edges from the current
    values, so that long chains converge in few passes.
    """

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        valid_messages = messages.filter(
            f"({message_sql}) IS NOT NULL AND dst IS NOT NULL"
        )
        return valid_messages.groupBy(expr("dst AS node")).agg(
            expr(f"min({message_sql}) AS value")
        )

    def run_sparse_phase(state: DataFrame) -> DataFrame:
        # No message can fall below the minimum pending value, so nodes at or below it are final.
        min_pending = state.filter("pending").agg(F.min("value")).scalar()
        final_nodes = materialize(
            state.filter(col("value") <= min_pending).selectExpr("node AS dst")
        )
        active_edges = materialize(
            skew_join(edges, final_nodes, "dst", "left_anti", spread="src")
        )
        return _propagate_sparse_updates(
            state,
            lambda nodes, _: aggregate_messages(
                join_node_attributes(active_edges, "src", nodes)
            ),
            sparse_limit,
        )

    checkpointer = IterationCheckpointer()
    join_edges = _make_edge_joiner(edges)
    sparse_limit = 0 if shortcuts else _get_sparse_frontier_limit(edges)
    state = frontier = checkpointer.save(
        seeds.groupBy("node").agg(expr("min(value) AS value"))
    )
    while True:
        candidates = [state.selectExpr("node", "value", "0 AS step")]
        for step in range(1, STEPS_PER_PASS + 1):
            frontier = aggregate_messages(join_edges(frontier))
            candidates.append(frontier.withColumn("step", lit(step)))
        # A value received before the last step has already been propagated.
        state = checkpointer.save(
            union_all(candidates)
            .groupBy("node")
            .agg(expr("min(struct(value, step)) AS best"))
            .selectExpr("node", "best.*", f"best.step = {STEPS_PER_PASS} AS pending")
        )
        if 0 < (pending_count := state.filter("pending").count()) <= sparse_limit:
            with scratch_scope(state.sparkSession):
                state = checkpointer.save(run_sparse_phase(state.drop("step")))
            pending_count = state.filter("pending").count()
        if not pending_count:
            return state.select("node", "value")
        frontier = state.filter("step > 0" if shortcuts else "pending")
        if shortcuts:
            join_edges = _make_edge_joiner(edges.unionByName(shortcuts(state)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node of its undirected ``component``.

    Every node also gets a shortcut edge to its representative, the smallest node found so far. A
    lower label thus reaches the representative and all members at once, and components merge in a
    logarithmic number of passes.
    """
    undirected_edges = materialize(
        symmetrize_edges(edges.select("src", "dst")).distinct()
    )

    def build_representative_edges(state: DataFrame) -> DataFrame:
        return symmetrize_edges(
            state.filter("node != value").selectExpr("node AS src", "value AS dst")
        )

    seeds = undirected_edges.selectExpr("src AS node", "least(src, dst) AS value")
    return propagate_minimum(
        seeds, undirected_edges, shortcuts=build_representative_edges
    ).withColumnRenamed("value", "component")


@self_cleaning
def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Remove source and sink nodes for ``STEPS_PER_PASS`` rounds and return the remaining edges."""
    edges = materialize(edges)
    reversed_edges = reverse_edges(edges).selectExpr("*", "false AS forward")
    join_edges = _make_edge_joiner(
        edges.selectExpr("*", "true AS forward").unionByName(reversed_edges)
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    for _ in range(STEPS_PER_PASS):
        nodes = (
            join_edges(nodes)
            .groupBy(expr("dst AS node"))
            .agg(expr("min(forward) != max(forward) AS passes_on"))
            .filter("passes_on")
            .select("node")
        )
    return join_node_attributes(join_node_attributes(edges, "src", nodes), "dst", nodes)


@self_cleaning
def _select_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Select each ``node``'s first ancestor and first descendant under a seeded random order."""
    # Search the graph and its reversed copy in the same passes.
    combined_edges = union_all(
        directed_edges.selectExpr(
            f"struct(src AS id, {forward} AS forward) AS src",
            f"struct(dst AS id, {forward} AS forward) AS dst",
        )
        for directed_edges, forward in (
            (edges, "true"),
            (reverse_edges(edges), "false"),
        )
    )
    seeds = combined_edges.selectExpr("explode(array(src, dst)) AS node").selectExpr(
        "node", f"struct(xxhash64(node.id, {seed}) AS lot, node AS pivot) AS value"
    )

    def build_pivot_edges(state: DataFrame) -> DataFrame:
        return state.selectExpr("value.pivot AS src", "node AS dst").filter(
            "src != dst"
        )

    return (
        propagate_minimum(seeds, combined_edges, shortcuts=build_pivot_edges)
        .groupBy(expr("node.id AS node"))
        .agg(
            expr("max(value.pivot.id) FILTER (WHERE node.forward) AS ancestor"),
            expr("max(value.pivot.id) FILTER (WHERE NOT node.forward) AS descendant"),
        )
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected ``component`` and its ``size``.

    A component is labelled by its smallest node, and its members share the same ancestors and
    descendants. A node whose two pivots match is in that pivot's component, and an edge between
    nodes with different pivots is on no cycle. Each iteration removes those nodes and edges, which
    partitions the remaining graph as in quicksort.
    """
    remaining_edges = _trim_sources_and_sinks(
        edges.select("src", "dst").filter("src != dst").distinct()
    )
    assignments = [
        remaining_edges.selectExpr("src AS node", "src AS ancestor").limit(0)
    ]
    while not remaining_edges.isEmpty():
        pivots = _select_pivots(remaining_edges, seed=len(assignments))
        assignments.append(pivots.filter("ancestor = descendant").drop("descendant"))
        unassigned = pivots.filter("ancestor != descendant")
        for endpoint in ("src", "dst"):
            subgraph_labels = unassigned.selectExpr(
                "node", f"struct(ancestor, descendant) AS {endpoint}_part"
            )
            remaining_edges = join_node_attributes(
                remaining_edges, endpoint, subgraph_labels
            )
        remaining_edges = _trim_sources_and_sinks(
            remaining_edges.filter("src_part = dst_part").select("src", "dst")
        )

    members = union_all(assignments)
    components = (
        members.groupBy("ancestor")
        .agg(expr("min(node) AS component"), expr("count(*) AS size"))
        .filter("size > 1")
    )
    return skew_join(members, components, "ancestor", spread="node").select(
        "node", "component", "size"
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` and ``core`` number of each non-isolated ``node``, ignoring direction.

    A node's core number is the largest k such that k of its neighbours have a core number of at
    least k. Starting from the degrees, that rule only ever lowers the estimates and converges to
    the exact values (Montresor et al., "Distributed k-core decomposition"). Neighbours are counted
    per estimate before the window, so a hub's window holds distinct estimates, not neighbours.
    """
    undirected_edges = materialize(
        symmetrize_edges(edges.select("src", "dst").filter("src != dst")).distinct()
    )
    degrees = undirected_edges.groupBy(expr("src AS node")).agg(
        expr("count(*) AS degree")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(desc("value"))
    )
    join_edges = _make_edge_joiner(undirected_edges)
    checkpointer = IterationCheckpointer()
    sparse_limit = _get_sparse_frontier_limit(undirected_edges)

    def compute_h_index(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("dst", "value")
            .count()
            .withColumn("supporters", cumulative_count)
            .groupBy(expr("dst AS node"))
            .agg(expr("max(least(value, supporters)) AS value"))
        )

    def recompute_neighbour_estimates(
        frontier: DataFrame, lookup_values: Lookup
    ) -> DataFrame:
        affected_nodes = materialize(
            join_node_attributes(undirected_edges, "src", frontier)
            .selectExpr("dst AS node")
            .distinct()
        )
        incoming_edges = materialize(
            join_node_attributes(undirected_edges, "dst", affected_nodes)
        )
        return compute_h_index(
            join_node_attributes(
                incoming_edges,
                "src",
                lookup_values(incoming_edges.selectExpr("src AS node")),
            )
        )

    estimates = degrees.withColumnRenamed("degree", "value")
    while True:
        for _ in range(STEPS_PER_PASS):
            previous_estimates = estimates
            estimates = compute_h_index(join_edges(estimates))
        state = checkpointer.save(
            _aggregate_min_states(
                [
                    estimates.withColumn("pending", lit(True)),
                    previous_estimates.withColumn("pending", lit(False)),
                ]
            )
        )
        if 0 < (pending_count := state.filter("pending").count()) <= sparse_limit:
            with scratch_scope(state.sparkSession):
                state = checkpointer.save(
                    _propagate_sparse_updates(
                        state, recompute_neighbour_estimates, sparse_limit
                    )
                )
            pending_count = state.filter("pending").count()
        estimates = state.drop("pending")
        if not pending_count:
            return degrees.join(estimates.withColumnRenamed("value", "core"), "node")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``; edges must have a positive ``weight``.

    Dangling nodes distribute their score uniformly, which only rescales the solution of
    ``x = 1 + damping * inflow(x)``, so that system is iterated and normalised once at the end. If
    the last step added no more than ``tolerance`` to any node, all later steps together add at most
    that fraction to any score, so ``tolerance`` bounds every score's relative error.
    """
    edges = materialize(
        edges.selectExpr("src", "dst", "CAST(weight AS double) AS weight")
    )
    out_weights = edges.groupBy(expr("src AS node")).agg(expr("sum(weight) AS sent"))
    transitions = materialize(
        join_node_attributes(edges, "src", out_weights).selectExpr(
            "src", "dst", f"{damping}D * weight / sent AS share"
        )
    )
    base_inflow = transitions.selectExpr("dst AS node", "share AS inflow", "0D AS gain")
    sum_exprs = (expr("sum(inflow) AS inflow"), expr("sum(gain) AS gain"))
    join_edges = _make_edge_joiner(transitions)
    checkpointer = IterationCheckpointer()

    state = (
        base_inflow.selectExpr("node", "inflow", "inflow AS gain")
        .groupBy("node")
        .agg(*sum_exprs)
    )
    while not state.filter(f"gain > {tolerance}").isEmpty():
        for _ in range(RANK_STEPS_PER_PASS):
            contributions = join_edges(state).selectExpr(
                "dst AS node", "share * inflow AS inflow", "share * gain AS gain"
            )
            state = contributions.union(base_inflow).groupBy("node").agg(*sum_exprs)
        state = checkpointer.save(state)

    masses = nodes.join(state, "node", "left").selectExpr(
        "node", "1 + coalesce(inflow, 0) AS mass"
    )
    total_mass = masses.agg(F.sum("mass")).scalar()
    return masses.select("node", (col("mass") / total_mass).alias("score"))


def affinity_clusters(edges: DataFrame, min_internal_ratio: float) -> DataFrame:
    """Assign each non-isolated ``node`` to a ``cluster``, labelled by its smallest member.

    In every final cluster, at least ``min_internal_ratio`` of its members' edge ``weight`` is
    internal. Starting from singletons, all clusters below that ratio merge along their heaviest
    edge at once (Bateni et al., "Affinity clustering", 2017), so their number at least halves with
    each level.
    """
    cluster_edges = materialize(
        symmetrize_edges(edges).groupBy("src", "dst").agg(expr("sum(weight) AS weight"))
    )
    members = cluster_edges.selectExpr("src AS node", "src AS cluster").distinct()
    while True:
        merge_edges = materialize(
            cluster_edges.groupBy("src")
            .agg(
                expr(
                    "min_by(dst, struct(-weight, dst)) FILTER (WHERE src != dst) AS dst"
                ),
                expr("sum(IF(src = dst, weight, 0)) AS inside"),
                expr("sum(weight) AS overall"),
            )
            .filter(f"inside < {min_internal_ratio} * overall")
        )
        if merge_edges.isEmpty():
            return members
        components = connected_components(merge_edges)
        members = materialize(
            _relabel_nodes(members, "cluster", components, spread="node")
        )
        cluster_edges = _relabel_nodes(
            _relabel_nodes(cluster_edges, "src", components, "dst"),
            "dst",
            components,
            "src, weight",
        )
        cluster_edges = materialize(
            cluster_edges.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))
        )


def _relabel_nodes(
    rows: DataFrame, column: str, components: DataFrame, spread: str
) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    labels = components.withColumnRenamed("node", column)
    return (
        skew_join(rows, labels, column, "left", spread=spread)
        .withColumn(column, coalesce("component", column))
        .drop("component")
    )
