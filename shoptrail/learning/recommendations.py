"""Product recommendations based on the product communities each user browses.

This is a factor model with one factor per community, learned from all product-to-product transitions. A user's
affinity for a community (``taste``) is the number of its products they clicked. A product's weight (``appeal``) is
its share of the community's distinct user-product clicks. A user's best candidates are therefore at the top of their
communities' rankings, so the exact top N is found without a cross join of users with products or with a best
seller's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.skew import find_busy_keys
from shoptrail.plans.networks import detect_product_communities
from shoptrail.plans.products import get_product_clicks
from shoptrail.session import task_count
from shoptrail.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    materialize,
)

# Community IDs are product IDs, which are positive, so 0 cannot collide with one.
_GLOBAL_RANKING_ID = 0
_BLOCK_SIZE = 10_000
# Most users need only this many top ranks, and that subset of the rankings is usually small enough to broadcast.
_TOP_PLACES = 64


def recommend_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """For each user with clicks, recommend ``n`` products clicked only by other users, ranked by ``taste * appeal``.

    Results are backfilled by global popularity with products outside the user's communities, so each user gets
    ``n`` recommendations unless fewer candidates remain.
    """
    clicks = materialize(
        get_product_clicks(actions).select("user_id", "product_id").distinct()
    )
    hot_users, hot_products = find_busy_keys(clicks, ["user_id"], ["product_id"])
    rankings, row_counts = checkpoint_with_metrics(
        _build_product_rankings(clicks, detect_product_communities(actions)),
        whole="count(*)",
        top=f"count_if(place <= {_TOP_PLACES})",
    )
    # ``depth`` is the number of ranks to scan to find ``n`` products the user hasn't clicked.
    affinities, affinity_metrics = checkpoint_with_metrics(
        lookup_join(
            clicks,
            rankings.select("product_id", "chart"),
            "product_id",
            "inner",
            row_counts["whole"],
            hot_products,
        )
        .groupBy("user_id", "chart")
        .agg(expr("count(*) AS taste"), expr(f"count(*) + {int(n)} AS depth")),
        places="coalesce(sum(depth), 0)",
    )
    head_ranks = affinities.selectExpr(
        "*", f"explode(sequence(1, least(depth, {_TOP_PLACES}))) AS place"
    )
    head_df = lookup_join(
        head_ranks,
        rankings.where(f"place <= {_TOP_PLACES}"),
        ["chart", "place"],
        row_count=row_counts["top"],
    )
    tail_df = lookup_join(
        _expand_tail_ranks(affinities),
        rankings,
        ["chart", "place"],
        row_count=row_counts["whole"],
    )
    score_expr = f"if(chart = {_GLOBAL_RANKING_ID}, -place, taste * appeal) AS score"
    # Co-locate each user's candidates and clicks in a single shuffle. Hot user keys are salted by product.
    candidates = (
        head_df.unionByName(tail_df)
        .selectExpr("user_id", "product_id", score_expr, "false AS known")
        .unionByName(clicks.selectExpr("*", "double(NULL) AS score", "true AS known"))
        .withColumn("part", hot_users.part("product_id"))
        .repartition(
            task_count(actions.sparkSession, affinity_metrics["places"]),
            "user_id",
            "part",
        )
        .groupBy("user_id", "part", "product_id")
        .agg(
            expr("max(score) AS score"),
            expr("bool_or(known AND user_id IS NOT NULL) AS known"),
        )
        .where("score IS NOT NULL AND NOT known")
    )
    order_by = [desc("score"), "product_id"]
    top_n = top_n_per_group(
        top_n_per_group(candidates, ["user_id", "part"], order_by, n),
        ["user_id"],
        order_by,
        n,
    )
    return top_n.select("user_id", "rank", "product_id")


def _build_product_rankings(clicks: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and weight (``appeal``) in the global and community rankings (``chart``)."""
    entries = checkpoint(
        clicks.groupBy("product_id")
        .agg(expr("count(*) AS fans"))
        .join(communities, "product_id", "left")
        .selectExpr(
            "product_id",
            "fans",
            f"explode(array_compact(array({_GLOBAL_RANKING_ID}, community_id))) AS chart",
        )
    )
    totals, ranking_count = checkpoint_with_count(
        entries.groupBy("chart").agg(expr("sum(fans) AS total"))
    )
    window = SkewAwareWindow.of_rows(
        entries.withColumn("obscurity", -col("fans")),
        ["chart"],
        ["obscurity", "product_id"],
    )
    ranked = lookup_join(
        window.numbered("place").rows(), totals, "chart", row_count=ranking_count
    )
    return ranked.selectExpr("chart", "place", "product_id", "fans / total AS appeal")


def _expand_tail_ranks(affinities: DataFrame) -> DataFrame:
    """Generate one row per rank from ``_TOP_PLACES + 1`` through ``depth`` for each user and ranking."""
    return (
        affinities.where(f"depth > {_TOP_PLACES}")
        .selectExpr(
            "*", f"explode(sequence({_TOP_PLACES + 1}, depth, {_BLOCK_SIZE})) AS block"
        )
        .repartition(task_count(affinities.sparkSession), "user_id", "chart", "block")
        .selectExpr(
            "* EXCEPT (block)",
            f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, depth))) AS place",
        )
    )
