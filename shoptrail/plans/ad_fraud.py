"""Detect click fraud that the daily threshold misses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions.times import DAY, MINUTE
from shoptrail.operators.components import connected_components
from shoptrail.operators.cooccurrence import find_cooccurring_pairs
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import SkewAwareWindow, with_running_total
from shoptrail.plans.ad_bans import DEFAULT_BAN_RULE
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

_DAY_MS = DAY * 1000
_BUCKET_MS = 10 * MINUTE * 1000


def find_sliding_day_offenders(
    clicks: DataFrame, threshold: int = DEFAULT_BAN_RULE.threshold
) -> DataFrame:
    """Find user-ad pairs with more than ``threshold`` clicks in any sliding 24-hour window.

    Each click contributes +1 at its event time and -1 a day later, so the window count is a running total. It is
    computed only for pairs whose combined count over two consecutive days exceeds the threshold.
    """
    keys = ["userid", "adid"]
    two_day_count_sql = "sum(count) OVER (PARTITION BY userid, adid ORDER BY event_day RANGE 1 PRECEDING) AS two_days"
    candidates, candidate_count = checkpoint_with_count(
        clicks.groupBy(*keys, "event_day")
        .count()
        .selectExpr("*", two_day_count_sql)
        .groupBy(*keys)
        .agg(expr("max(count) AS peak_day_count"), expr("max(two_days) AS most"))
        .where(col("most") > threshold)
    )
    deltas = checkpoint(
        lookup_join(
            clicks.selectExpr(*keys, "unix_millis(event_time) AS ms"),
            candidates,
            keys,
            "left_semi",
            candidate_count,
        )
        .selectExpr(*keys, f"stack(2, ms, 1, ms + {_DAY_MS}, -1) AS (ms, change)")
        .groupBy(*keys, "ms")
        .agg(expr("sum(change) AS change"))
    )
    return (
        with_running_total(deltas, keys, ["ms"], expr(f"ms div {_BUCKET_MS}"), "change")
        .where(col("running") > threshold)
        .groupBy(*keys)
        .agg(
            expr("max(running) AS peak_load"),
            expr("timestamp_millis(min(ms)) AS first_over_at"),
        )
        .join(candidates.drop("most"), keys)
    )


def detect_rapid_area_changes(
    clicks: DataFrame, within_seconds: int = 10 * MINUTE, min_hops: int = 3
) -> DataFrame:
    """Find users whose consecutive clicks change area within ``within_seconds`` at least ``min_hops`` times."""
    click_locations = clicks.selectExpr(
        "userid", "unix_millis(event_time) AS ms", "record_id", "area"
    )
    # Resent clicks have identical timestamps, so time bucketing is not guaranteed to split a hot user's rows.
    user_window = SkewAwareWindow.of_rows(
        click_locations, ["userid"], ["ms", "record_id"]
    )
    click_pairs = user_window.with_neighbours(
        next_ms=("ms", 1), next_area=("area", 1)
    ).rows()
    hop_ms_sql = f"if(next_area != area AND next_ms - ms <= {int(within_seconds) * 1000}, next_ms - ms, NULL)"
    return (
        click_pairs.groupBy("userid")
        .agg(
            expr(f"count({hop_ms_sql}) AS hop_count"),
            expr(f"min({hop_ms_sql}) AS shortest_hop_ms"),
            expr("count(*) AS click_count"),
            expr("count(DISTINCT area) AS area_count"),
        )
        .where(col("hop_count") >= min_hops)
    )


def detect_click_rings(
    clicks: DataFrame, min_cooccurrences: int = 3, min_members: int = 3
) -> DataFrame:
    """Find connected components of users who repeatedly share an ``occasion``: the same ad, city and second.

    Users with identical occasion sets form a clique, which is collapsed into one representative node. A click
    farm of a million accounts running one script thus becomes a single node, and its pairs are never generated.
    """
    coincident_clicks = _get_coincident_clicks(clicks)
    # Fingerprint each occasion set with two independent 64-bit hashes, which makes collisions negligible.
    fingerprint_sql = "struct(bit_xor(xxhash64(1, occasion)), bit_xor(xxhash64(2, occasion))) AS habit"
    candidates = coincident_clicks.groupBy("userid").agg(
        expr(fingerprint_sql), expr("count(*) AS occasions")
    )
    candidates, user_count = checkpoint_with_count(
        candidates.where(col("occasions") >= min_cooccurrences)
    )
    cliques = checkpoint(
        candidates.groupBy("habit").agg(
            expr("min(userid) AS node"), expr("count(*) AS members")
        )
    )

    node_clicks = lookup_join(
        coincident_clicks.withColumnRenamed("userid", "node"),
        cliques,
        "node",
        "left_semi",
        user_count,
    )
    node_clicks = node_clicks.selectExpr(
        "node AS member", "occasion AS group", "1L AS weight"
    )
    edges = checkpoint(find_cooccurring_pairs(node_clicks, min_cooccurrences))
    neighbour_counts = (
        lookup_join(
            edges.selectExpr("stack(2, a, b, b, a) AS (squad, node)"),
            cliques,
            "node",
            row_count=user_count,
        )
        .groupBy(expr("squad AS node"))
        .agg(expr("sum(members) AS partners"))
    )
    ring_assignments = checkpoint(
        cliques.join(connected_components(edges), "node", "left")
        .join(neighbour_counts, "node", "left")
        .selectExpr(
            "habit",
            "members",
            "coalesce(component, node) AS ring_id",
            "members - 1 + coalesce(partners, 0) AS link_count",
        )
    )
    rings = (
        ring_assignments.groupBy("ring_id")
        .agg(expr("sum(members) AS ring_size"))
        .where(col("ring_size") >= min_members)
    )
    ring_cliques = lookup_join(ring_assignments, rings, "ring_id", row_count=user_count)
    ring_members = lookup_join(candidates, ring_cliques, "habit", row_count=user_count)
    return ring_members.select("userid", "ring_id", "ring_size", "link_count")


def _get_coincident_clicks(clicks: DataFrame) -> DataFrame:
    """Return the distinct ``userid`` and ``occasion`` pairs for occasions shared by multiple users."""
    occasion_sql = "concat_ws(' ', adid, city, unix_seconds(event_time)) AS occasion"
    user_occasions = checkpoint(clicks.selectExpr("userid", occasion_sql).distinct())
    shared_occasions, shared_count = checkpoint_with_count(
        user_occasions.groupBy("occasion").count().where("count > 1")
    )
    return checkpoint(
        lookup_join(
            user_occasions, shared_occasions, "occasion", "left_semi", shared_count
        )
    )
