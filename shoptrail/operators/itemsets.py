"""Frequent itemset mining with a maximum itemset size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` of 2 to ``max_size`` items with weighted support of at least ``min_count``.

    ``basket_items`` has one row per ``basket`` and ``item``, with the basket's ``weight``.

    Each pass extends the itemsets by one item, using only items that were frequent with the previous
    prefix. The cost of a large basket therefore depends on its frequent itemsets, not on all its
    subsets. FP-growth has no size limit, so three very large baskets could produce 2^100 results.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    is_frequent = col("count") >= min_count
    frequent_items, item_count = checkpoint_with_count(
        basket_items.groupBy("item")
        .agg(expr("sum(weight) AS count"))
        .where(is_frequent)
    )
    candidates = checkpoint(
        lookup_join(basket_items, frequent_items, "item", "left_semi", item_count)
        .groupBy("basket", "weight")
        .agg(expr("sort_array(collect_list(item)) AS offered"))
        .where("size(offered) > 1")
        .selectExpr("weight", "slice(offered, 1, 0) AS itemset", "offered")
    )
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        candidates = candidates.selectExpr(
            "*", "posexplode(slice(offered, 1, size(offered) - 1)) AS (place, item)"
        ).selectExpr(
            "weight",
            "array_append(itemset, item) AS itemset",
            "slice(offered, place + 2, size(offered)) AS offered",
        )
        frequent_extensions, extension_count = checkpoint_with_count(
            candidates.selectExpr("weight", "itemset", "explode(offered) AS item")
            .groupBy("itemset", "item")
            .agg(expr("sum(weight) AS count"))
            .where(is_frequent)
        )
        itemsets_by_size.append(
            frequent_extensions.selectExpr(
                "array_append(itemset, item) AS itemset", "count"
            )
        )
        extensions_by_prefix = frequent_extensions.groupBy("itemset").agg(
            expr("collect_list(item) AS partners")
        )
        candidates = (
            lookup_join(
                candidates,
                extensions_by_prefix,
                "itemset",
                row_count=extension_count * size,
            )
            .selectExpr(
                "weight", "itemset", "array_intersect(offered, partners) AS offered"
            )
            .where("size(offered) > 1")
        )
    return reduce(DataFrame.unionByName, itemsets_by_size)
