"""User segmentation based on category clicks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    from_json,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.functions.kinds import HAS_CATEGORY_CLICK
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import with_global_rank
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

_DISTANCE_TOLERANCE = 1e-7
# K-means always converges, so centroid movement is the only stopping criterion.
_MAX_ITERATIONS = 2**31 - 1


def cluster_users(actions: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Assign each user a ``segment`` using k-means and compute their ``distance`` to its centroid.

    A profile is a user's L2-normalized vector of clicks per category. There are ``k`` segments, or one per distinct
    profile if there are fewer than ``k``. Segments are numbered from 1 in order of their minimum user ID.
    """
    profiles = checkpoint(_build_user_profiles(actions))
    if k < 2 or profiles.isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        model = KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, predictionCol="cluster"
        ).fit(profiles)
        clustered = checkpoint(model.transform(profiles).drop("features"))

    # K-means can leave clusters empty. Fill each with the profile farthest from its current centroid.
    while len(cluster_ids := _get_sorted_cluster_ids(clustered)) < k:
        candidates = _with_centroid_distance(clustered).where(
            col("distance") > _DISTANCE_TOLERANCE
        )
        outlier = candidates.orderBy(desc("distance"), "user_id").first()
        if outlier is None:
            break
        profile_hash = (
            clustered.where(col("user_id") == outlier.user_id)
            .select(xxhash64("weights"))
            .first()[0]
        )
        new_cluster = when(
            xxhash64("weights") == profile_hash, max(cluster_ids) + 1
        ).otherwise(col("cluster"))
        clustered = clustered.withColumn("cluster", new_cluster)

    segment = array_position(lit(cluster_ids).cast("array<int>"), col("cluster")).cast(
        "int"
    )
    return _with_centroid_distance(clustered).select(
        "user_id", "click_count", segment.alias("segment"), "distance"
    )


def _build_user_profiles(actions: DataFrame) -> DataFrame:
    """Build each user's profile as a ``weights`` array of ``(position, weight)`` and a sparse ``features`` vector."""
    counts = checkpoint(
        actions.where(HAS_CATEGORY_CLICK)
        .groupBy("user_id", "click_category_id")
        .count()
    )
    categories = counts.select("click_category_id").distinct()
    category_index, category_count = checkpoint_with_count(
        with_global_rank(categories, ["click_category_id"])
    )
    users = (
        lookup_join(
            counts, category_index, "click_category_id", row_count=category_count
        )
        .groupBy("user_id")
        .agg(
            expr("sum(count) AS click_count"),
            expr("sum(double(count) * count) AS squares"),
            expr(
                "sort_array(collect_list(struct(int(rank - 1) AS position, count))) AS counts"
            ),
        )
    )
    # Divide before taking the square root so that proportional counts produce identical floats.
    weights_expr = "transform(counts, c -> struct(c.position, sqrt(double(c.count) * c.count / squares) AS weight))"
    # Parse the vector column from JSON to build it without leaving the JVM.
    vector_fields = f"0 AS type, {category_count} AS size, weights.position AS indices, weights.weight AS values"
    vector_json = expr(f"to_json(struct(struct({vector_fields}) AS features))")
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return users.withColumn("weights", expr(weights_expr)).select(
        "user_id", "click_count", "weights", vector.alias("features")
    )


def _get_sorted_cluster_ids(clustered: DataFrame) -> list[int]:
    min_user_ids = (
        clustered.groupBy("cluster").agg(expr("min(user_id) AS least")).collect()
    )
    return [row.cluster for row in sorted(min_user_ids, key=lambda row: row.least)]


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    """Compute each unit vector x's distance to its centroid m as sqrt(1 - 2 x.m + m.m), which keeps x sparse."""
    entries = clustered.selectExpr(
        "user_id", "click_count", "cluster", "inline(weights)"
    )
    cluster_sizes = clustered.groupBy("cluster").agg(expr("count(*) AS users"))
    centroids = (
        entries.groupBy("cluster", "position")
        .agg(expr("sum(weight) AS total"))
        .join(cluster_sizes, "cluster")
        .selectExpr("cluster", "position", "total / users AS mean")
        .withColumn(
            "mean_squared", expr("sum(mean * mean)").over(Window.partitionBy("cluster"))
        )
    )
    return (
        entries.join(centroids, ["cluster", "position"])
        .groupBy("user_id", "click_count", "cluster")
        .agg(
            expr(
                "sqrt(greatest(0, 1 - 2 * sum(weight * mean) + max(mean_squared))) AS distance"
            )
        )
    )
