"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component`` and component ``size``.

    Self-loops are ignored. Each component is labelled by its smallest node ID. Edges are rewired until
    each component is a star around that node, as in Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The iteration count is logarithmic in path length, the edge count never grows,
    and a hub's neighbours are only aggregated, never collected into a list.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
    )
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges.groupBy("high", "low").agg(expr("bool_or(moved) AS moved")),
            edge_count="count(*)",
            moved_count="count_if(moved)",
        )
        if not metrics["moved_count"]:
            break
        edges = _rewire_edges(edges, metrics["edge_count"])

    leaves = edges.selectExpr("high AS node", "low AS component")
    sizes = leaves.groupBy("component").agg(expr("count(*) + 1 AS size"))
    roots = sizes.selectExpr("component AS node", "component", "size")
    return roots.unionByName(
        lookup_join(leaves, sizes, "component", row_count=metrics["edge_count"])
    )


def _rewire_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    # Large-star step: connect each node's larger neighbours to its smallest neighbour.
    min_neighbours = (
        edges.groupBy("high")
        .agg(expr("min(low) AS least"))
        .withColumnRenamed("high", "low")
    )
    large_star_edges = lookup_join(
        edges, min_neighbours, "low", "left", edge_count
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")
    # Small-star step: connect its remaining smaller neighbours to the smallest one too.
    min_neighbours = large_star_edges.groupBy("high").agg(expr("min(low) AS least"))
    return lookup_join(
        large_star_edges, min_neighbours, "high", row_count=edge_count
    ).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
