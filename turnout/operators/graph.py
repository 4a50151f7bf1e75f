"""Iterative graph algorithms implemented as joins and aggregations.

``edges`` are distinct ``node, neighbour`` rows without nulls or self-loops. State is checkpointed
to shared storage between steps, so losing an executor only requires recomputing one step.
High-degree nodes are salted in every join.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.draws import random_int64
from turnout.scaling.hot_keys import HotKeys, find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import (
    release_materialized,
    materialize,
    replace_materialized,
)

_NODE_KEY = ["node"]

# Contraction orders the nodes by id for this many steps, and randomly afterwards.
_STEPS_BY_ID = 2
# BFS steps to run before adding shortcut edges, and steps between compactions of the stored paths.
_STEPS_WITHOUT_SHORTCUTS = 12
_STEPS_PER_MERGE = 16
# PageRank runs this many iterations in a single query between checkpoints.
_STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, deduplicated."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    directions = [
        {"node": node, "neighbour": neighbour},
        {"node": neighbour, "neighbour": node},
    ]
    return edges.select(explode_records(directions)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for symmetric edges, labelling each component with a member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node is merged into the
    node with the lowest random rank in its neighbourhood, and edges are remapped to those leaders.
    The graph shrinks by a constant factor per step for any topology, including long paths. The
    first steps use node ids as ranks, which immediately collapses a star centred on its lowest id.
    """
    edges, leaders_by_step = materialize(edges), []
    while not edges.isEmpty():
        node_rank, neighbour_rank = (
            (
                F.col(endpoint)
                if len(leaders_by_step) < _STEPS_BY_ID
                else random_int64(len(leaders_by_step), "leader", endpoint)
            )
            for endpoint in edges.columns
        )
        leader = F.when(node_rank <= F.min(neighbour_rank), F.col("node")).otherwise(
            F.min_by("neighbour", neighbour_rank)
        )
        leaders = materialize(edges.groupBy("node").agg(leader.alias("leader")))
        leaders_by_step.append(leaders)

        # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
        hot_nodes = find_hot_keys(edges, _NODE_KEY)
        relabelled = edges
        for _ in range(2):
            relabelled = balanced_join(
                relabelled, leaders, _NODE_KEY, "inner", hot=hot_nodes
            ).select(
                F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
            )
        edges = replace_materialized(
            edges, relabelled.filter(F.col("node") != F.col("neighbour")).distinct()
        )

    # Propagate labels backwards: a node inherits its leader's component, or else its leader's id.
    components = edges.toDF("node", "component")
    for leaders in reversed(leaders_by_step):
        components = balanced_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = components.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``node, hops, source`` with each target's nearest source, or nulls if unreachable.

    ``sources`` and ``targets`` have one column, ``node``. Runs a multi-source BFS over symmetric
    edges and stops as soon as no target's path can improve. Ties go to the smallest source id.
    """
    edges = materialize(edges)
    hot_nodes = find_hot_keys(edges, _NODE_KEY)
    weighted_edges = edges.withColumn("length", F.lit(1))
    initial_frontier = sources.withColumns(
        {"hops": F.lit(0).cast("long"), "source": F.col("node")}
    )
    frontiers = [materialize(initial_frontier)]
    pending = materialize(
        targets.join(edges.select("node").distinct(), _NODE_KEY, "semi")
    )

    def should_continue() -> bool:
        return not (pending.isEmpty() or frontiers[-1].isEmpty())

    while len(frontiers) <= _STEPS_WITHOUT_SHORTCUTS and should_continue():
        # An already visited neighbour of the frontier must be in one of the last two frontiers.
        frontiers.append(
            _relax_edges(
                union_all(frontiers[-2:]), frontiers[-1], weighted_edges, hot_nodes
            )
        )
        pending = replace_materialized(
            pending, pending.join(frontiers[-1], _NODE_KEY, "anti")
        )
    paths = union_all(frontiers)
    if should_continue():
        paths = _search_distant_targets(edges, hot_nodes, paths, frontiers[-1], pending)
    return targets.join(paths, _NODE_KEY, "left")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node, score`` after a fixed number of PageRank iterations.

    Dangling nodes distribute their score evenly over all nodes. Each iteration propagates score
    along the edges and adds a uniform teleport term. Because the update is linear, the result is a
    weighted sum of the flows from propagating one unit per node for 0, 1, 2, ... steps. The flows
    need no global aggregate between steps, so several steps run as one query that shuffles the
    edges once. The weights are computed from the flow totals afterwards.
    """
    edges = materialize(edges)
    hot_nodes = find_hot_keys(edges, _NODE_KEY)
    out_weights = edges.groupBy("node").agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(
        balanced_join(edges, out_weights, _NODE_KEY, "inner", hot=hot_nodes)
    )
    # Spark would infer this filter for only some steps, which would prevent shuffle reuse.
    weighted_edges = weighted_edges.filter(F.isnotnull("neighbour"))

    nodes = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    checkpoints = [
        materialize(nodes.withColumns({"flow": F.lit(1.0), "step": F.lit(0)}))
    ]
    for start_step in range(0, iterations, _STEPS_PER_CHECKPOINT):
        flow = checkpoints[-1].filter(F.col("step") == start_step).drop("step")
        flows = []
        for step in range(
            start_step + 1, min(start_step + _STEPS_PER_CHECKPOINT, iterations) + 1
        ):
            flow = (
                balanced_join(weighted_edges, flow, _NODE_KEY, "inner", hot=hot_nodes)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(F.sum(F.col("flow") * F.col("share")).alias("flow"))
            )
            flows.append(flow.withColumn("step", F.lit(step)))
        checkpoints.append(materialize(union_all(flows)))

    all_flows = union_all(checkpoints)
    totals = dict(all_flows.groupBy("step").sum("flow").collect())
    weights = _compute_teleport_terms(
        [totals.get(step, 0.0) for step in range(iterations + 1)]
    )[::-1]
    score = F.sum(F.col("flow") * F.lit(weights)[F.col("step")])
    return all_flows.groupBy("node").agg(score.alias("score"))


def _search_distant_targets(
    edges: DataFrame,
    hot_nodes: HotKeys,
    paths: DataFrame,
    frontier: DataFrame,
    pending: DataFrame,
) -> DataFrame:
    """Continue the search for the ``pending`` targets that are reachable from the frontier.

    Social graphs have a small diameter, except for long chains of ticket transfers. The search
    therefore adds shortcut edges along such chains, doubling their length in each step.
    """
    components = materialize(connected_components(edges))
    frontier_components = (
        components.join(frontier, _NODE_KEY, "semi").select("component").distinct()
    )
    reachable = balanced_join(
        components, frontier_components, ["component"], "left_semi"
    )
    pending = replace_materialized(pending, pending.join(reachable, _NODE_KEY, "semi"))
    release_materialized(components)

    weighted_edges = edges.withColumn("length", F.lit(1))
    shortcuts = _generate_shortcuts(edges, hot_nodes)
    checkpoints = [materialize(paths)]
    while not pending.isEmpty():
        weighted_edges = union_all([weighted_edges, *islice(shortcuts, 1)])
        frontier = _relax_edges(
            union_all(checkpoints), frontier, weighted_edges, hot_nodes
        )
        if len(checkpoints) == _STEPS_PER_MERGE:
            stale = checkpoints
            checkpoints = [materialize(_select_shortest_paths(union_all(checkpoints)))]
            release_materialized(*stale)
        checkpoints.append(frontier)
        # Every later candidate is longer than the shortest path in the current frontier.
        (min_hops,) = frontier.agg(F.min("hops")).first()
        if min_hops is None:
            break
        settled = union_all(checkpoints).filter(F.col("hops") <= min_hops)
        pending = replace_materialized(
            pending, pending.join(settled, _NODE_KEY, "anti")
        )
    return _select_shortest_paths(union_all(checkpoints))


def _relax_edges(
    known_paths: DataFrame,
    frontier: DataFrame,
    weighted_edges: DataFrame,
    hot_nodes: HotKeys,
) -> DataFrame:
    """Extend the frontier by one edge and materialize the paths that improve on ``known_paths``."""
    candidates = balanced_join(
        weighted_edges, frontier, _NODE_KEY, "inner", hot=hot_nodes
    ).select(
        F.col("neighbour").alias("node"),
        (F.col("hops") + F.col("length")).alias("hops"),
        "source",
        F.lit(True).alias("is_offer"),
    )
    return materialize(
        _select_shortest_paths(union_all([known_paths, candidates]))
        .filter("is_offer")
        .drop("is_offer")
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum row per node. Nulls sort first, so known paths win ties with candidates."""
    best = F.min(F.struct(*paths.columns[1:])).alias("best")
    return paths.groupBy("node").agg(best).select("node", "best.*")


def _generate_shortcuts(edges: DataFrame, hot_nodes: HotKeys) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8, ... through nodes of degree two.

    Each path tracks its ``second`` and ``penultimate`` nodes to prevent backtracking.
    """
    neighbours = F.array(F.min("neighbour"), F.max("neighbour"))
    paths = (
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"), neighbours.alias("ends"))
        .filter(F.col("degree") == 2)
        .select("node", F.explode("ends").alias("second"))
        .withColumns({"penultimate": F.col("node"), "neighbour": F.col("second")})
    )
    for doublings in range(1, edges.count().bit_length()):
        first_half = paths.toDF("start", "second", "came_from", "node")
        second_half = paths.withColumnRenamed("second", "going_to")
        paths = materialize(
            balanced_join(first_half, second_half, _NODE_KEY, "inner", hot=hot_nodes)
            .filter(F.col("came_from") != F.col("going_to"))
            .select(F.col("start").alias("node"), "second", "penultimate", "neighbour")
        )
        if paths.isEmpty():
            return
        yield paths.select("node", "neighbour", F.lit(2**doublings).alias("length"))


def _compute_teleport_terms(flow_totals: list[float]) -> list[float]:
    """Return the initial score, then each iteration's teleport term that makes scores sum to 1."""
    node_count, terms = max(flow_totals[0], 1.0), []
    for step in range(len(flow_totals)):
        propagated_mass = sum(
            term * flow_totals[step - prior_step]
            for prior_step, term in enumerate(terms)
        )
        terms.append((1 - propagated_mass) / node_count)
    return terms
