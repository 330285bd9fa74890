"""Search analysis: top keywords, autocomplete suggestions and click-through to products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from shoptrail.functions.kinds import HAS_PRODUCT_CLICK
from shoptrail.functions.labels import normalize_keyword
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.operators.joins import asof_join, lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.sources.scratch import checkpoint, checkpoint_with_metrics


def get_searches(actions: DataFrame) -> DataFrame:
    """Return actions with a non-blank search term, adding its normalized form as ``keyword``."""
    return actions.where("trim(search_keyword) != ''").withColumn(
        "keyword", normalize_keyword("search_keyword")
    )


def get_area_top_keywords(
    actions: DataFrame, cities: DataFrame, n: int = 10
) -> DataFrame:
    """Return each area's ``n`` most searched keywords, with search and distinct user counts."""
    counts = (
        lookup_join(get_searches(actions), cities.select("city_id", "area"), "city_id")
        .groupBy("area", "keyword")
        .agg(
            expr("count(*) AS search_count"),
            expr("count(DISTINCT user_id) AS user_count"),
        )
    )
    return top_n_per_group(counts, ["area"], [desc("search_count"), "keyword"], n)


def build_search_suggestions(
    actions: DataFrame, n: int = 5, min_users: int = 3
) -> DataFrame:
    """Return the top ``n`` keywords by distinct users for each keyword prefix (``typed``)."""
    popular_keywords = (
        get_searches(actions)
        .groupBy("keyword")
        .agg(expr("count(DISTINCT user_id) AS user_count"))
        .where(col("user_count") >= min_users)
    )
    prefixes = popular_keywords.selectExpr(
        "*", "explode(sequence(1, length(keyword))) AS letters"
    ).selectExpr("left(keyword, letters) AS typed", "keyword", "user_count")
    return top_n_per_group(prefixes, ["typed"], [desc("user_count"), "keyword"], n)


def compute_search_click_through(
    actions: DataFrame, lookback_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute searches, attributed product clicks and click-through rate per keyword.

    A click is attributed to its session's latest search within ``lookback_seconds``, including the click's
    own second. Ties between searches in the same second go to the keyword that sorts first.
    """
    session_actions = get_timestamped_actions(actions.where("session_id IS NOT NULL"))
    events = checkpoint(
        session_actions.where(f"{HAS_PRODUCT_CLICK} OR search_keyword IS NOT NULL")
        .groupBy(
            "session_id", "second", normalize_keyword("search_keyword").alias("keyword")
        )
        .agg(expr(f"count_if({HAS_PRODUCT_CLICK}) AS count"))
    )
    searches = events.where("keyword IS NOT NULL")
    candidate_searches = searches.groupBy("session_id", "second").agg(
        expr("min(keyword) AS keyword")
    )
    clicks = events.where("count > 0").drop("keyword")
    attributed_clicks = (
        asof_join(clicks, candidate_searches, ["session_id"], "second", HOUR)
        .where(f"second - match.second <= {int(lookback_seconds)}")
        .groupBy("session_id", "match.second", "match.keyword")
        .agg(expr("sum(count) AS clicks"))
    )
    return (
        searches.selectExpr("keyword", "0L AS clicks")
        .unionByName(attributed_clicks.select("keyword", "clicks"))
        .groupBy("keyword")
        .agg(
            expr("count_if(clicks = 0) AS search_count"),
            expr("count_if(clicks > 0) AS clicked_searches"),
            expr("sum(clicks) AS click_count"),
        )
        .selectExpr("*", "clicked_searches / search_count AS click_rate")
    )


def find_heavy_hitter_keywords(actions: DataFrame, one_in: int = 200) -> DataFrame:
    """Find keywords that account for at least ``1 / one_in`` of all searches.

    The first pass uses a fixed number of counters to find candidates with no false negatives, and the
    second pass counts those candidates exactly. Other keywords are not counted individually.
    """
    keywords = get_searches(actions).selectExpr(
        "keyword", "xxhash64(keyword) AS fingerprint"
    )
    candidate_hashes = keywords.freqItems(
        ["fingerprint"], support=1 / (one_in + 1)
    ).first()[0]
    candidate_keyword = when(col("fingerprint").isin(candidate_hashes), col("keyword"))
    counts, metrics = checkpoint_with_metrics(
        keywords.groupBy(candidate_keyword.alias("keyword")).agg(
            expr("count(*) AS search_count")
        ),
        total="coalesce(sum(search_count), 0)",
    )
    heavy_hitters = counts.where(
        f"keyword IS NOT NULL AND search_count * {int(one_in)} >= {metrics['total']}"
    )
    return heavy_hitters.selectExpr("*", f"{metrics['total']}L AS total_searches")
