"""Market basket analysis. A basket is the set of distinct product or category ids in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, isnotnull, sort_array

from shoptrail.functions.ids import parse_id_list
from shoptrail.operators.cooccurrence import find_cooccurring_pairs
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)


def _build_basket_items(actions: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return one row per ``basket`` and ``item``, along with the number of non-empty orders.

    Identical baskets are deduplicated, with their order count stored in ``weight``.
    """
    baskets, metrics = checkpoint_with_metrics(
        actions.where(isnotnull(column))
        .groupBy(sort_array(array_distinct(parse_id_list(column))).alias("items"))
        .agg(expr("count(*) AS weight"))
        .selectExpr("*", "monotonically_increasing_id() AS basket"),
        orders="coalesce(sum(if(size(items) > 0, weight, 0)), 0)",
    )
    return (
        baskets.selectExpr("basket", "weight", "explode(items) AS item"),
        metrics["orders"],
    )


def find_product_pairs(actions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that occur in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    basket_items, order_count = _build_basket_items(actions, "order_product_ids")
    pairs = checkpoint(
        find_cooccurring_pairs(
            basket_items.selectExpr("item AS member", "basket AS group", "weight"),
            min_baskets,
        )
    )
    item_counts, product_count = checkpoint_with_count(
        basket_items.groupBy("item").agg(expr("sum(weight) AS baskets"))
    )
    for side in ("a", "b"):
        side_counts = item_counts.selectExpr(
            f"item AS {side}", f"baskets AS baskets_{side}"
        )
        pairs = lookup_join(pairs, side_counts, side, row_count=product_count)
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_count",
        "shared / baskets_a AS confidence_ab",
        "shared / baskets_b AS confidence_ba",
        f"shared / baskets_a * {order_count} / baskets_b AS lift",
    )


def find_frequent_category_sets(
    actions: DataFrame,
    min_baskets: int = 3,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` categories that meet both ``min_baskets`` and ``min_support``."""
    basket_items, order_count = _build_basket_items(actions, "order_category_ids")
    min_count = max(min_baskets, math.ceil(order_count * Fraction(str(min_support))))
    return find_frequent_itemsets(basket_items, min_count, max_size).selectExpr(
        "array_join(itemset, ',') AS category_ids",
        "size(itemset) AS set_size",
        "count AS basket_count",
        f"count / {order_count} AS support",
    )
