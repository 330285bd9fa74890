"""Click fraud scoring for all ad users, trained on a labelled subset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_seconds

from shoptrail.functions.times import DAY, HOUR, MINUTE
from shoptrail.learning.scoring import fit_and_score
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

# Click volume, single-ad concentration, click rate, geographic spread, night activity and coordinated clicking.
_FEATURES = [
    "ln(clicks)",
    "ln(peak_count)",
    "ln(greatest(peak_count, 8))",
    "ln(ad_days)",
    "ln(minutes)",
    "ln(cities)",
    "ln(greatest(cities, 4))",
    "night_clicks / clicks",
    "ln(1 + crowded_occasions)",
    "crowded_occasions / (occasions + 3)",
]


def build_user_features(clicks: DataFrame) -> DataFrame:
    """Build per-user count features that distinguish bots and fraud rings from real users. No labels are used."""
    event_keys = ["adid", "city", "second"]
    user_events = (
        clicks.withColumn("second", unix_seconds("event_time"))
        .groupBy("userid", *event_keys)
        .count()
    )
    user_events = checkpoint(user_events)
    shared_events = (
        user_events.groupBy(*event_keys)
        .agg(expr("count(*) AS crowd"))
        .where("crowd > 1")
    )
    shared_events, shared_event_count = checkpoint_with_count(shared_events)
    enriched_events = lookup_join(
        user_events, shared_events, event_keys, "left", shared_event_count
    ).selectExpr("*", f"second div {DAY} AS day", f"second div {MINUTE} AS minute")
    grouping_sets = [
        ["userid", "day", "adid"],
        ["userid", "minute"],
        ["userid", "city"],
    ]
    counts = enriched_events.groupingSets(
        grouping_sets, "userid", "day", "adid", "minute", "city"
    ).agg(
        expr("sum(count) AS clicks"),
        expr(f"sum(if(pmod(second, {DAY}) < {6 * HOUR}, count, 0)) AS night_clicks"),
        expr("count(*) AS occasions"),
        expr("count(crowd) AS crowded_occasions"),
    )
    sum_cols = ("clicks", "night_clicks", "occasions", "crowded_occasions")
    return counts.groupBy("userid").agg(
        expr("max(clicks) FILTER (WHERE adid IS NOT NULL) AS peak_count"),
        expr("count(adid) AS ad_days"),
        expr("count(minute) AS minutes"),
        expr("count(city) AS cities"),
        *(
            expr(f"sum({col}) FILTER (WHERE city IS NOT NULL) AS {col}")
            for col in sum_cols
        ),
    )


def compute_fraud_scores(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each user's ``peak_count`` and fraud ``score`` from 0 to 1. Null labels are excluded from training."""
    user_features = checkpoint(build_user_features(clicks))
    train_df = checkpoint(
        user_features.join(labels.where("is_fraud IS NOT NULL"), "userid")
    )
    return fit_and_score(user_features, train_df, "is_fraud", _FEATURES).select(
        "userid", "peak_count", "score"
    )
