"""Product embeddings in which products browsed in similar contexts have similar vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.joins import lookup_join
from shoptrail.plans.products import get_product_neighbours
from shoptrail.sources.scratch import checkpoint, checkpoint_with_metrics

# Maximum share of a vector's squared norm allocated to the popularity dimension.
_MAX_POPULARITY = 0.75


def train_product_embeddings(
    actions: DataFrame, vector_size: int = 16, iterations: int = 6
) -> DataFrame:
    """Compute a unit ``vector`` for each ``product_id`` in any transition, so dot products are cosine similarities.

    Each vector is initialized pseudo-randomly and iteratively updated to the weighted mean of its neighbours in the
    click graph, as in Lin and Cohen, "Power Iteration Clustering" (2010). Vectors are mean-centred between iterations
    so they don't collapse to a single point. Fewer iterations preserve finer differences. Unlike with word2vec, the
    vectors stay partitioned, so no machine has to hold the whole catalog.

    The last dimension encodes popularity, since users also navigate between otherwise unrelated best sellers.
    Drop it to compare products by user preference alone.
    """
    if vector_size < 2:
        raise ValueError("a vector needs an axis for taste and one for popularity")
    edges = checkpoint(get_product_neighbours(actions))
    dim_cols = [f"x{i}" for i in range(vector_size - 1)]
    norm_expr = f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)}) AS length"
    mean_exprs = {
        col: f"coalesce(sum(weight * {col}) / sum(weight), 0)" for col in dim_cols
    }

    messages = edges.selectExpr(
        "*",
        *(f"xxhash64(neighbour, '{col}') / {2.0**63}D AS {col}" for col in dim_cols),
    )
    for remaining in reversed(range(max(iterations, 1))):
        embeddings, metrics = checkpoint_with_metrics(
            messages.groupBy("product_id")
            .agg(
                expr("sum(weight) AS weight"),
                *(expr(f"sum(weight * {col}) AS {col}") for col in dim_cols),
            )
            .selectExpr("*", norm_expr)
            .selectExpr(
                "product_id",
                "weight",
                *(f"if(length > 0, {col} / length, 0) AS {col}" for col in dim_cols),
            ),
            products="count(*)",
            mean_weight="coalesce(avg(weight), 1)",
            **mean_exprs,
        )
        if remaining:
            centred_exprs = (f"{col} - {metrics[col]!r}D AS {col}" for col in dim_cols)
            neighbours = embeddings.selectExpr(
                "product_id AS neighbour", *centred_exprs
            )
            messages = lookup_join(
                edges, neighbours, "neighbour", row_count=metrics["products"]
            )
    popularity_expr = f"{_MAX_POPULARITY}D * weight / (weight + {metrics['mean_weight']!r}D) AS popularity"
    vector_expr = f"array({', '.join(f'{col} * sqrt(1 - popularity)' for col in dim_cols)}, sqrt(popularity))"
    return embeddings.selectExpr("*", popularity_expr).selectExpr(
        "product_id", f"cast({vector_expr} AS array<float>) AS vector"
    )
