"""PageRank over a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.joins import can_broadcast, lookup_join
from shoptrail.session import task_count
from shoptrail.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_BLOCK_LINKS = 100_000


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of every ``node`` in the edges ``(source, target, weight)``. Scores sum to 1.

    A node distributes its score in proportion to its outgoing edge weights; dangling nodes distribute
    theirs uniformly. Edges are partitioned once and cached, so each iteration only shuffles scores. A
    hub's edges are split into blocks, with its score replicated to each.
    """
    edges = checkpoint(edges)
    nodes, node_count = checkpoint_with_count(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            expr("sum(weight) AS total"),
            expr(f"int(count(weight) div {_BLOCK_LINKS}) + 1 AS blocks"),
        )
    )
    scores = nodes.selectExpr("node", "blocks", f"1D / {max(node_count, 1)} AS score")
    if not node_count:
        return scores.drop("blocks")

    links = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), "source", row_count=node_count
    ).selectExpr(
        "source",
        "int(pmod(xxhash64(target), blocks)) AS block",
        "target",
        "weight / total AS share",
        "0 AS blocks",
    )
    # A zero-weight self-loop carries every node and its block count into the next iteration.
    links = links.union(nodes.selectExpr("node", "0", "node", "0D", "blocks"))
    with cached(
        links.repartition(task_count(edges.sparkSession), "source", "block")
    ) as partitioned_links:
        for _ in range(iterations):
            replicated_scores = scores.selectExpr(
                "node AS source", "explode(sequence(0, blocks - 1)) AS block", "score"
            )
            replicated_scores = replicated_scores.hint(
                "broadcast"
                if can_broadcast(replicated_scores, node_count)
                else "shuffle_hash"
            )
            contributions, metrics = checkpoint_with_metrics(
                partitioned_links.join(replicated_scores, ["source", "block"])
                .groupBy(expr("target AS node"))
                .agg(
                    expr("max(blocks) AS blocks"),
                    expr("sum(score * share) AS received"),
                ),
                handed_on="sum(received)",
            )
            base_score = (1 - damping * metrics["handed_on"]) / node_count
            scores = contributions.selectExpr(
                "node", "blocks", f"{base_score!r}D + {damping!r}D * received AS score"
            )
    return scores.drop("blocks")
