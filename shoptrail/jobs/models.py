"""Jobs that train a model on historical data and apply it. ``cutoff`` is the first date excluded from training."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from shoptrail.functions.times import to_epoch_seconds
from shoptrail.learning.demand import forecast_category_clicks
from shoptrail.learning.fraud import compute_fraud_scores
from shoptrail.learning.next_page import predict_next_pages
from shoptrail.learning.payment import compute_payment_scores
from shoptrail.learning.recommendations import recommend_products
from shoptrail.learning.segments import cluster_users
from shoptrail.learning.vectors import train_product_embeddings
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.plans.ad_log import get_valid_ad_clicks
from shoptrail.session import tune_partitions
from shoptrail.sources.tables import read_table, read_tables


def learn_click_fraud(
    spark: SparkSession, source: str, *, cutoff: str = "2020-01-09"
) -> DataFrame:
    """Train on fraud review labels and score every ad user, to catch fraud that the daily limit misses."""
    records, reviews = read_tables(spark, source, "ads_log", "fraud_reviews")
    training_reviews = reviews.where(
        unix_seconds("reviewed_at") < to_epoch_seconds(dt.date.fromisoformat(cutoff))
    )
    with tune_partitions(spark, records.count()):
        return compute_fraud_scores(get_valid_ad_clicks(records), training_reviews)


def learn_session_payment(
    spark: SparkSession, source: str, *, cutoff: str = "2019-12-16"
) -> DataFrame:
    """Predict from a session's first minute whether it will result in a payment."""
    actions, users = read_tables(spark, source, "user_visit_action", "user_info")
    return compute_payment_scores(actions, users, dt.date.fromisoformat(cutoff))


def learn_product_recommendations(
    spark: SparkSession, source: str, *, cutoff: str = "2019-12-23", n: int = 10
) -> DataFrame:
    """Recommend products that each user hasn't clicked yet, based on the communities they browse."""
    actions = read_table(spark, source, "user_visit_action")
    training_actions = get_timestamped_actions(actions).where(
        col("action_time") < dt.date.fromisoformat(cutoff).isoformat()
    )
    with tune_partitions(spark, actions.count()):
        return recommend_products(training_actions, n)


def learn_user_segments(
    spark: SparkSession, source: str, *, segments: int = 8
) -> DataFrame:
    """Cluster users into segments by the categories that they click."""
    return cluster_users(read_table(spark, source, "user_visit_action"), segments)


def learn_next_page(
    spark: SparkSession, source: str, *, cutoff: str = "2019-12-16"
) -> DataFrame:
    """Predict each visitor's next page, for prefetching."""
    return predict_next_pages(
        read_table(spark, source, "user_visit_action"), dt.date.fromisoformat(cutoff)
    )


def learn_category_demand(
    spark: SparkSession, source: str, *, cutoff: str = "2019-12-30"
) -> DataFrame:
    """Forecast each category's daily clicks for the week starting at the cutoff."""
    return forecast_category_clicks(
        read_table(spark, source, "user_visit_action"), dt.date.fromisoformat(cutoff)
    )


def learn_product_vectors(
    spark: SparkSession, source: str, *, size: int = 16
) -> DataFrame:
    """Train product embeddings on session click sequences, for search and recommendation."""
    return train_product_embeddings(
        read_table(spark, source, "user_visit_action"), size
    )
