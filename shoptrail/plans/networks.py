"""Graph analysis of the action log: products that are browsed together and accounts that share sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.communities import find_communities
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.similarity import find_similar_sets
from shoptrail.plans.products import get_product_clicks, count_product_transitions
from shoptrail.plans.sessions import HAS_SESSION_AND_TIME
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count


def build_product_graph(actions: DataFrame) -> DataFrame:
    """Return product-to-product click transitions as weighted edges."""
    return count_product_transitions(actions).selectExpr(
        "product_id AS source", "next_product_id AS target", "move_count AS weight"
    )


def compute_product_pagerank(
    actions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the click transition graph."""
    return pagerank(build_product_graph(actions), iterations, damping).selectExpr(
        "node AS product_id", "score"
    )


def detect_product_communities(
    actions: DataFrame, min_improvement: float = 0.1
) -> DataFrame:
    """Detect communities in the product graph, labelling each with its smallest product ID.

    Communities are seeded from the categories, which saves most passes over the full graph. If that run
    doesn't raise the modularity by ``min_improvement``, detection is retried from singleton communities.
    """
    edges = checkpoint(build_product_graph(actions))
    seed_communities = (
        get_product_clicks(actions)
        .where(HAS_SESSION_AND_TIME)
        .groupBy(
            expr("product_id AS node"),
            expr("coalesce(click_category_id, -1) AS category"),
        )
        .count()
        .groupBy("node")
        .agg(expr("min_by(category, (-count, category)) AS community"))
    )
    best = find_communities(edges, seed_communities)
    if best.modularity < best.starting_modularity + min_improvement:
        best = max(best, find_communities(edges), key=lambda result: result.modularity)
    return best.members.selectExpr(
        "node AS product_id", "degree AS move_count", "community AS community_id"
    )


def find_similar_products(
    actions: DataFrame, min_similarity: float = 0.5, min_users: int = 5
) -> DataFrame:
    """Find product pairs clicked by nearly the same users, such as variants and duplicate listings."""
    product_users = (
        get_product_clicks(actions)
        .selectExpr("product_id AS set_id", "user_id AS element")
        .distinct()
    )
    return find_similar_sets(product_users, min_similarity, min_users).selectExpr(
        "a AS product_a", "b AS product_b", "shared AS shared_users", "similarity"
    )


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts linked by shared sessions, directly or transitively.

    A shared session is represented by its smallest user ID (``host``). Only hosts linked through a user enter
    the graph, so a kiosk session with a million users is a single node and no user pairs are generated.
    """
    session_users = checkpoint(actions.select("session_id", "user_id").distinct())
    shared_sessions, shared_session_count = checkpoint_with_count(
        session_users.where("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(expr("min(user_id) AS host"), expr("count(*) AS users"))
        .where("users > 1")
    )
    user_hosts = lookup_join(
        session_users, shared_sessions, "session_id", "left", shared_session_count
    )
    user_nodes, user_count = checkpoint_with_count(
        user_hosts.groupBy("user_id").agg(expr("coalesce(min(host), user_id) AS node"))
    )
    edges = lookup_join(
        user_hosts.where("host IS NOT NULL"),
        user_nodes,
        "user_id",
        row_count=user_count,
    )
    components = connected_components(edges.selectExpr("host AS a", "node AS b"))
    members = lookup_join(user_nodes, components, "node", "left", shared_session_count)
    members = checkpoint(
        members.selectExpr("user_id", "coalesce(component, node) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return lookup_join(members, group_sizes, "group_id", row_count=user_count).select(
        "user_id", "group_id", "group_size"
    )
