"""Product analysis: clicks by location, click transitions and conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from shoptrail.functions.kinds import HAS_PRODUCT_CLICK
from shoptrail.functions.rendering import share_text
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.operators.joins import asof_join, lookup_join
from shoptrail.operators.ranking import top_labels_per_group, top_n_per_group
from shoptrail.operators.sequences import with_global_rank
from shoptrail.plans.actions import explode_order_payment_lines, get_timestamped_actions
from shoptrail.plans.sessions import build_session_steps
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

# A product is in band A or B if higher-ranked products account for less than this percentage of all clicks.
BAND_LIMITS = {"A": 80, "B": 95}


def get_product_clicks(actions: DataFrame) -> DataFrame:
    """Return clicks on real products, with ``click_product_id`` renamed to ``product_id``."""
    return actions.where(HAS_PRODUCT_CLICK).withColumnRenamed(
        "click_product_id", "product_id"
    )


def with_city_and_product(
    df: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``city_name``, ``area`` and ``product_name``; rows with an unknown city or product are dropped."""
    enriched = lookup_join(
        df, products.select("product_id", "product_name"), "product_id"
    )
    return lookup_join(enriched, cities, "city_id")


def enrich_clicks(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return actions with a known city and a clicked catalog product, enriched with their names."""
    clicks = with_city_and_product(
        actions.withColumnRenamed("click_product_id", "product_id"), cities, products
    )
    return clicks.selectExpr(
        "date",
        "session_id",
        "product_id AS click_product_id",
        "product_name",
        "city_id",
        "city_name",
        "area",
    )


def count_area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the click ``count`` per area and product ID."""
    area_clicks = lookup_join(
        get_product_clicks(actions), cities.select("city_id", "area"), "city_id"
    )
    return area_clicks.groupBy("area", "product_id").count()


def count_area_product_city_clicks(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the click ``count`` per area, product name and city name, including the voucher if it is in the catalog."""
    return (
        enrich_clicks(actions, cities, products)
        .groupBy("area", "product_name", "city_name")
        .count()
    )


def get_area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return each area's ``n`` most clicked products, including ties, with their top two cities' shares as text.

    Only the top products are counted by city, in a second scan of two columns with a minimal shuffle.
    """
    catalog_counts = count_area_product_clicks(actions, cities).join(
        products.select("product_id", "product_name"), "product_id"
    )
    top_products, top_count = checkpoint_with_count(
        top_n_per_group(catalog_counts, ["area"], [desc("count")], n, ties=True)
    )
    group_keys = ["area", "product_id", "product_name"]
    city_clicks = lookup_join(get_product_clicks(actions), cities, "city_id")
    clicks = lookup_join(
        city_clicks,
        top_products.select(*group_keys),
        ["area", "product_id"],
        row_count=top_count,
    )
    return top_labels_per_group(
        clicks.groupBy(*group_keys, "city_name").count(), group_keys, "city_name", 2
    ).select(
        *group_keys,
        expr("total AS product_count"),
        share_text(col("leaders"), col("total")).alias("city_click_ratio"),
    )


def get_area_top_product_names(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return up to ``n`` most clicked product names per area, each with its top city by clicks."""
    counts = count_area_product_city_clicks(actions, cities, products)
    top_cities = top_labels_per_group(counts, ["area", "product_name"], "city_name", 1)
    return top_n_per_group(
        top_cities, ["area"], [desc("total"), asc_nulls_last("product_name")], n
    ).selectExpr(
        "area",
        "rank",
        "product_name",
        "total AS product_count",
        "leaders[0].label AS city_name",
        "leaders[0].count AS city_count",
    )


def build_area_product_city_rollup(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up clicks per product name at city, area and shop level, each with its share of the parent level."""
    counts = count_area_product_city_clicks(
        actions, cities, products.where("product_name IS NOT NULL")
    )
    totals = {
        "area_count": F.sum("count").over(Window.partitionBy("product_name", "area")),
        "shop_count": F.sum("count").over(Window.partitionBy("product_name")),
    }
    # A product name has at most one row per city, so one shuffle by name covers both windows and the distinct.
    levels_sql = """stack(3, 'city', area, city_name, count, count / area_count,
                         'area', area, '', area_count, area_count / shop_count,
                         'shop', '', '', shop_count, 1D) AS (level, area, city_name, click_count, parent_share)"""
    rollup = (
        counts.repartition("product_name")
        .withColumns(totals)
        .selectExpr("product_name", levels_sql)
        .distinct()
    )
    return rollup.select(
        "level", "product_name", "area", "city_name", "click_count", "parent_share"
    )


def compute_product_conversion(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute click, order, payment and buyer counts and conversion rates for every catalog product."""
    clicks = actions.selectExpr(
        "click_product_id AS product_id", "'click' AS stage", "bigint(NULL) AS buyer"
    )
    lines = explode_order_payment_lines(actions).selectExpr(
        "product_id", "stage", "if(stage = 'pay', user_id, NULL) AS buyer"
    )
    counts = (
        clicks.unionByName(lines)
        .groupBy("product_id")
        .agg(
            *(
                expr(f"count_if(stage = '{stage}') AS {stage}_count")
                for stage in ("click", "order", "pay")
            ),
            expr("count(DISTINCT buyer) AS buyer_count"),
        )
    )
    catalog_counts = (
        products.select("product_id", "product_name")
        .join(counts, "product_id", "left")
        .fillna(0)
    )
    return catalog_counts.selectExpr(
        "*",
        "try_divide(order_count, click_count) AS order_rate",
        "try_divide(pay_count, order_count) AS pay_rate",
    )


def compute_product_click_pareto(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Rank clicked catalog products by clicks, with their cumulative share and ABC band."""
    counts = (
        get_product_clicks(actions)
        .groupBy("product_id")
        .agg(expr("count(*) AS click_count"))
    )
    catalog_counts = counts.join(products, "product_id", "left_semi")
    band_cases = " ".join(
        f"WHEN (running - click_count) * 100 < total * {limit} THEN '{band}'"
        for band, limit in BAND_LIMITS.items()
    )
    return with_global_rank(
        catalog_counts, [desc("click_count"), "product_id"], "click_count"
    ).selectExpr(
        "product_id",
        "click_count",
        "rank",
        "running / total AS cumulative_share",
        f"CASE {band_cases} ELSE 'C' END AS band",
    )


def find_unpaid_order_lines(
    actions: DataFrame, grace_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Find order lines that the user paid more than ``grace_seconds`` after ordering, or never paid."""
    join_keys = ["user_id", "product_id"]
    lines = checkpoint(
        get_timestamped_actions(explode_order_payment_lines(actions))
        .select(*join_keys, "second", "stage")
        .distinct()
    )
    orders, payments = (
        lines.where(col("stage") == stage).drop("stage") for stage in ("order", "pay")
    )
    return (
        asof_join(orders, payments, join_keys, "second", HOUR, forward=True)
        .where(f"match IS NULL OR match.second - second > {int(grace_seconds)}")
        .selectExpr(
            "user_id",
            "timestamp_seconds(second) AS ordered_at",
            "product_id",
            "timestamp_seconds(match.second) AS paid_at",
        )
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count in-session click transitions from ``product_id`` to a different ``next_product_id`` as ``move_count``."""
    return (
        build_session_steps(get_product_clicks(actions), "product_id")
        .with_neighbours(next_product_id=("product_id", 1))
        .rows()
        .where("next_product_id != product_id")
        .groupBy("product_id", "next_product_id")
        .agg(expr("count(*) AS move_count"))
    )


def get_product_neighbours(actions: DataFrame) -> DataFrame:
    """Return each ``product_id`` and ``neighbour`` pair, with transitions in both directions summed as ``weight``."""
    symmetric_sql = "stack(2, product_id, next_product_id, next_product_id, product_id) AS (product_id, neighbour)"
    edges = count_product_transitions(actions).selectExpr(symmetric_sql, "move_count")
    return edges.groupBy("product_id", "neighbour").agg(
        expr("sum(move_count) AS weight")
    )


def get_top_next_products(actions: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` products most often clicked after each product, with their share of its transitions."""
    transitions = count_product_transitions(actions)
    totals = transitions.groupBy("product_id").agg(expr("sum(move_count) AS total"))
    top_transitions = top_n_per_group(
        transitions, ["product_id"], [desc("move_count"), "next_product_id"], n
    )
    return top_transitions.join(totals, "product_id").selectExpr(
        "product_id",
        "next_product_id",
        "move_count",
        "move_count / total AS share",
        "rank",
    )
