"""Community detection on a weighted graph by modularity optimisation.

This is the Louvain method of Blondel et al., "Fast unfolding of communities in large networks" (2008),
with all moves of a pass computed in parallel by a join and two aggregations.
"""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from shoptrail.operators.joins import can_broadcast, lookup_join
from shoptrail.operators.skew import HotKeys, find_busy_keys
from shoptrail.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_folder,
    materialize,
)

# Move only a sample of nodes per pass; otherwise neighbours would swap communities indefinitely.
_NODE_SAMPLE_PERCENT = 70
_MERGING_PASSES = 3
_REFINING_PASSES = 2


@dataclass(frozen=True)
class CommunityAssignment:
    """``members`` has each ``node`` with its ``degree`` and ``community``, labelled by its smallest node ID."""

    members: DataFrame
    modularity: float
    starting_modularity: float


@dataclass(frozen=True)
class _Graph:
    """A graph whose ``links`` hold the edge ``weight`` per ``node`` and ``neighbour``, including self-loops.

    ``alone`` has every node's ``degree`` and singleton ``community``; ``modularity`` scores that assignment.
    Edges are symmetric, so the hot keys in ``hubs`` apply to either endpoint.
    """

    links: DataFrame
    alone: DataFrame
    hubs: HotKeys
    size: int
    total_degree: int
    modularity: float

    def at(self, endpoint: str, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join edges to a table with one row per node, using ``endpoint`` as the join key."""
        return lookup_join(
            edges,
            nodes,
            endpoint,
            row_count=self.size,
            busy=replace(self.hubs, keys=[endpoint]),
        )


def find_communities(
    edges: DataFrame,
    initial_assignment: DataFrame | None = None,
    min_gain: float = 0.002,
) -> CommunityAssignment:
    """Detect communities in the undirected edges ``(source, target, weight)``. Node IDs must be integers.

    ``initial_assignment`` maps every ``node`` to a starting ``community`` and defaults to singletons. Each
    iteration merges whole communities and then moves individual nodes, until modularity improves by less
    than ``min_gain``. The final modularity is never lower than the initial one.
    """
    stack_args = "source, target, weight, target, source, weight, source, source, 0L, target, target, 0L"
    graph = _build_graph(
        edges.selectExpr(f"stack(4, {stack_args}) AS (node, neighbour, weight)")
    )
    members = (
        graph.alone
        if initial_assignment is None
        else checkpoint(graph.alone.drop("community").join(initial_assignment, "node"))
    )
    coarse_graph = (
        graph if initial_assignment is None else _contract_graph(graph, members)
    )
    starting_modularity = coarse_graph.modularity

    with scratch_folder(edges.sparkSession) as scratch_dir:
        for iteration in count():
            merged = _run_local_moving(
                coarse_graph, coarse_graph.alone, _MERGING_PASSES, f"merge {iteration}"
            )
            community_mapping = checkpoint(merged).selectExpr(
                "node AS community", "community AS merged"
            )
            reassigned = lookup_join(
                members, community_mapping, "community", row_count=coarse_graph.size
            )
            reassigned = checkpoint(
                reassigned.selectExpr("node", "degree", "merged AS community")
            )
            reassigned = materialize(
                _run_local_moving(
                    graph, reassigned, _REFINING_PASSES, f"refine {iteration}"
                ),
                scratch_dir,
            )
            candidate_graph = _contract_graph(graph, reassigned)
            gain = candidate_graph.modularity - coarse_graph.modularity
            if gain > 0:
                members, coarse_graph = reassigned, candidate_graph
            if gain < min_gain:
                break
        members = checkpoint(members)

    labels = members.groupBy("community").agg(expr("min(node) AS least"))
    labelled = lookup_join(members, labels, "community", row_count=coarse_graph.size)
    return CommunityAssignment(
        labelled.selectExpr("node", "degree", "least AS community"),
        coarse_graph.modularity,
        starting_modularity,
    )


def _build_graph(edges: DataFrame) -> _Graph:
    """Build a graph by summing parallel edges. ``edges`` must be symmetric, with a self-loop on every node."""
    summed_edges = checkpoint(
        edges.groupBy("node", "neighbour").agg(expr("sum(weight) AS weight"))
    )
    nodes, metrics = checkpoint_with_metrics(
        summed_edges.groupBy("node").agg(
            expr("sum(weight) AS degree"),
            expr("sum(if(node = neighbour, weight, 0)) AS own"),
        ),
        size="count(*)",
        total_degree="coalesce(sum(degree), 0)",
        modularity="coalesce(sum(own) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2), 0)",
    )
    singletons = nodes.selectExpr("node", "degree", "node AS community")
    [hubs] = (
        [HotKeys(["node"], {})]
        if can_broadcast(singletons, metrics["size"])
        else find_busy_keys(summed_edges, ["node"])
    )
    return _Graph(summed_edges, singletons, hubs, **metrics)


def _contract_graph(graph: _Graph, members: DataFrame) -> _Graph:
    """Contract each community into a single node. Edges are joined in one direction and then mirrored."""
    edges = graph.links.where("node <= neighbour")
    for endpoint in ("node", "neighbour"):
        community_lookup = members.selectExpr(
            f"node AS {endpoint}", f"community AS {endpoint}_community"
        )
        edges = graph.at(endpoint, edges, community_lookup)
    forward_edge = "node_community, neighbour_community, weight"
    reverse_edge = (
        "neighbour_community, node_community, if(node = neighbour, 0L, weight)"
    )
    return _build_graph(
        edges.selectExpr(
            f"stack(2, {forward_edge}, {reverse_edge}) AS (node, neighbour, weight)"
        )
    )


def _run_local_moving(
    graph: _Graph, members: DataFrame, passes: int, seed: str
) -> DataFrame:
    for step in range(passes):
        members = _move_nodes(
            graph, checkpoint(members) if step else members, f"{seed} {step}"
        )
    return members


def _move_nodes(graph: _Graph, members: DataFrame, seed: str) -> DataFrame:
    """Move each node in a hash-based sample to the neighbouring community with the highest modularity gain."""
    volumes = members.groupBy("community").agg(expr("sum(degree) AS volume"))
    community_lookup = lookup_join(members, volumes, "community", row_count=graph.size)
    community_lookup = community_lookup.selectExpr(
        "node AS neighbour", "community", "volume"
    )
    # One shuffle co-locates a node's edges for all later steps. A hub's edges are salted by community.
    candidates = (
        graph.at("neighbour", graph.links, community_lookup)
        .where(
            f"node = neighbour OR pmod(xxhash64(node, '{seed}'), 100) < {_NODE_SAMPLE_PERCENT}"
        )
        .withColumn("part", graph.hubs.part("community"))
        .selectExpr(
            "node",
            "part",
            "community",
            "volume",
            "weight",
            "node = neighbour AS is_home",
        )
        .repartition("node", "part")
        .groupBy("node", "part", "community", "volume")
        .agg(
            expr("sum(if(is_home, 0, weight)) AS pull"),
            expr("bool_or(is_home) AS is_home"),
        )
    )
    salts = explode(sequence(lit(0), graph.hubs.task_count() - 1))
    gain_expr = (
        f"pull - degree / {graph.total_degree} * (volume - if(is_home, degree, 0))"
    )
    best_moves = (
        candidates.join(
            graph.alone.select("node", "degree", salts.alias("part")), ["node", "part"]
        )
        .groupBy("node", "part")
        .agg(
            expr("max(degree) AS degree"),
            expr(f"max(({gain_expr} AS gain, is_home, community)) AS choice"),
        )
    )
    if graph.hubs:
        best_moves = best_moves.groupBy("node").agg(
            expr("max(degree) AS degree"), expr("max(choice) AS choice")
        )
    return best_moves.select("node", "degree", "choice.community")
