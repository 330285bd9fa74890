"""Model tests: holdout accuracy, data leakage and edge-case inputs."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col

from shoptrail.cli import JOBS
from shoptrail.jobs import models
from shoptrail.learning.demand import forecast_week
from shoptrail.learning.payment import compute_payment_scores
from shoptrail.learning.segments import cluster_users
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.sources.tables import read_table, read_tables
from tests.brute_force import (
    area_under_curve,
    count_product_transitions,
    group_sorted_sessions,
)
from tests.support import (
    make_action,
    assert_same_rows,
    append_source_file,
    make_input_df,
    collect_sorted_rows,
    read_stored_rows,
)

MODEL_JOBS = [name for name, job in JOBS.items() if job.__module__ == models.__name__]
parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward"])


def collect_timed_actions(spark, source: str) -> list[dict]:
    return (
        get_timestamped_actions(read_table(spark, source, "user_visit_action"))
        .toArrow()
        .to_pylist()
    )


def test_fraud_scores_beat_daily_peak_baseline_on_holdout(spark, sample):
    holdout_labels = {
        row["userid"]: row["is_fraud"]
        for row in read_stored_rows(sample, "fraud_reviews")
        if row["is_fraud"] is not None and row["reviewed_at"] >= dt.datetime(2020, 1, 9)
    }
    holdout_rows = [
        row
        for row in models.learn_click_fraud(spark, sample).collect()
        if row.userid in holdout_labels
    ]
    baseline_auc, model_auc = (
        area_under_curve(
            (row[column], holdout_labels[row.userid]) for row in holdout_rows
        )
        for column in ("peak_count", "score")
    )
    assert model_auc >= min(baseline_auc + 0.03, 0.95)


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, awkward, tmp_path):
    append_source_file(tmp_path, "ads_log", read_stored_rows(awkward, "ads_log"))
    reviews = read_stored_rows(awkward, "fraud_reviews")
    append_source_file(
        tmp_path,
        "fraud_reviews",
        [row for row in reviews if row["reviewed_at"] < dt.datetime(2020, 1, 9)],
    )
    with_holdout, without_holdout = (
        collect_sorted_rows(models.learn_click_fraud(spark, source))
        for source in (awkward, str(tmp_path))
    )
    assert with_holdout == [
        (user, peak, pytest.approx(score, abs=1e-6))
        for user, peak, score in without_holdout
    ]
    assert {user: peak for user, peak, _ in with_holdout}.items() >= {
        "sixty": 60,
        "night": 45,
    }.items()
    assert all(0 <= score <= 1 for _, _, score in with_holdout)


@parametrize_datasets
def test_payment_scores(spark, request, data):
    source = request.getfixturevalue(data)
    expected = []
    for session_id, rows in group_sorted_sessions(
        collect_timed_actions(spark, source), lambda row: 0
    ).items():
        first_minute_rows = [
            row for row in rows if row["second"] < rows[0]["second"] + 60
        ]
        if rows[0]["action_time"] >= "2019-12-16" and all(
            row["pay_category_ids"] is None for row in first_minute_rows
        ):
            expected.append(
                (
                    session_id,
                    len(first_minute_rows),
                    any(row["pay_category_ids"] is not None for row in rows),
                )
            )
    predictions = collect_sorted_rows(models.learn_session_payment(spark, source))
    assert_same_rows([row[:3] for row in predictions], expected)
    if data == "sample":
        baseline_auc, model_auc = (
            area_under_curve((row[column], row[2]) for row in predictions)
            for column in (1, 3)
        )
        assert model_auc >= baseline_auc + 0.02


def test_payment_score_uses_only_training_data_and_first_minute_of_session(
    spark, awkward
):
    actions_df, users_df = read_tables(spark, awkward, "user_visit_action", "user_info")
    first_minute_df = make_input_df(
        spark, "user_visit_action", [make_action("new", "2019-12-20 10:00:00", 2)]
    )
    later_actions_df = make_input_df(
        spark,
        "user_visit_action",
        [make_action("new", "2019-12-20 10:01:00", 7, pay_category_ids="1")],
    )
    scores = [
        compute_payment_scores(
            df.union(first_minute_df), users_df, dt.date(2019, 12, 16)
        )
        .where("session_id = 'new'")
        .first()
        .score
        for df in (
            actions_df.union(later_actions_df),
            actions_df.where(col("action_time") < "2019-12-16"),
        )
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


@parametrize_datasets
def test_recommendations(spark, request, data):
    source = request.getfixturevalue(data)
    train_products = defaultdict(set)
    holdout_pairs = set()
    for row in collect_timed_actions(spark, source):
        if (row["click_product_id"] or 0) > 0 and row["action_time"] < "2019-12-23":
            train_products[row["user_id"]].add(row["click_product_id"])
        else:
            holdout_pairs.add((row["user_id"], row["click_product_id"]))
    popularity = Counter(
        product for products in train_products.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        user: [product for product in ranked_products if product not in seen][:10]
        for user, seen in train_products.items()
    }

    recommendations = collect_sorted_rows(
        models.learn_product_recommendations(spark, source)
    )
    pairs = {(user, product) for user, _, product in recommendations}
    assert [row[:2] for row in recommendations] == [
        (user, rank + 1)
        for user in sorted(train_products)
        for rank in range(len(baseline[user]))
    ]
    assert len(pairs) == len(recommendations) and all(
        product in popularity and product not in train_products[user]
        for user, product in pairs
    )
    if data == "sample":
        assert len(pairs & holdout_pairs) >= 1.2 * sum(
            (user, product) in holdout_pairs
            for user in train_products
            for product in baseline[user]
        )


@parametrize_datasets
def test_user_segments(spark, request, data):
    source = request.getfixturevalue(data)
    counts = defaultdict(Counter)
    for row in read_stored_rows(source, "user_visit_action"):
        if row["click_category_id"] not in (None, -1):
            counts[row["user_id"]][row["click_category_id"]] += 1
    categories = sorted(
        {
            category
            for category_counts in counts.values()
            for category in category_counts
        }
    )
    profiles = np.array(
        [
            [counts[user][category] for category in categories]
            for user in sorted(counts)
        ],
        dtype=float,
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

    users, clicks, segments, distances = map(
        np.array, zip(*collect_sorted_rows(models.learn_user_segments(spark, source)))
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 9)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(zip(users, clicks)) == [
        (user, category_counts.total())
        for user, category_counts in sorted(counts.items())
    ]
    assert list(dict.fromkeys(segments)) == list(range(1, 9))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments - 1], abs=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.95


@pytest.mark.parametrize("different", [1, 3, 8])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, different):
    # Users sharing a profile differ only in click volume. Most users have the first profile.
    user_profiles = [*range(different), *[0] * 40]
    rows = [
        make_action(user_id=user, click_category_id=category)
        for user, profile in enumerate(user_profiles)
        for category in [1, *[2] * profile] * (user % 3 + 1)
    ]
    actual = collect_sorted_rows(
        cluster_users(make_input_df(spark, "user_visit_action", rows))
    )
    assert [(segment, round(distance, 6)) for _, _, segment, distance in actual] == [
        (profile + 1, 0) for profile in user_profiles
    ]


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        "shoptrail.learning.segments.KMeans",
        lambda k, **options: KMeans(k=2, **options),
    )
    rows = [make_action(user_id=user, click_category_id=user % 4) for user in range(8)]
    actual = collect_sorted_rows(
        cluster_users(make_input_df(spark, "user_visit_action", rows), k=4)
    )
    assert [segment for _, _, segment, _ in actual] == [1, 2, 3, 4] * 2


@parametrize_datasets
def test_next_page_prediction(spark, request, data):
    source = request.getfixturevalue(data)
    transition_counts = defaultdict(Counter)
    expected = []
    for session_id, rows in group_sorted_sessions(
        collect_timed_actions(spark, source), lambda row: row["page_id"]
    ).items():
        for step, (row, next_row) in enumerate(pairwise(rows), start=1):
            if next_row["action_time"] < "2019-12-16":
                transition_counts[row["page_id"]][next_row["page_id"]] += 1
            elif row["action_time"] >= "2019-12-16":
                expected.append((session_id, step, row["page_id"], next_row["page_id"]))
    predictions = collect_sorted_rows(models.learn_next_page(spark, source))
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(row[4] is not None for row in predictions)
    if data == "sample":
        baseline = {
            page: min(counts, key=lambda next_page: (-counts[next_page], next_page))
            for page, counts in transition_counts.items()
        }
        assert sum(row[3] == row[4] for row in predictions) >= sum(
            row[3] == baseline.get(row[2]) for row in predictions
        )


@parametrize_datasets
def test_demand_forecast(spark, request, data):
    source = request.getfixturevalue(data)
    clicks = Counter(
        (row["click_category_id"], row["action_day"])
        for row in collect_timed_actions(spark, source)
    )
    forecast_days = [
        dt.date(2019, 12, 30) + dt.timedelta(offset) for offset in range(7)
    ]
    train_categories = {
        category for category, day in clicks if day < forecast_days[0]
    } - {None, -1}
    forecast = collect_sorted_rows(models.learn_category_demand(spark, source))
    assert [row[:4] for row in forecast] == [
        (category, day, clicks[category, day], clicks[category, day - dt.timedelta(7)])
        for category in sorted(train_categories)
        for day in forecast_days
    ]
    assert all(0 <= row[4] < float("inf") for row in forecast)
    if data == "sample":
        assert sum(abs(row[4] - row[2]) for row in forecast) <= 0.9 * sum(
            abs(row[3] - row[2]) for row in forecast
        )


def test_forecast_ignores_single_day_spike():
    weekly_pattern = np.array([10.0, 10, 10, 10, 20, 30, 30])
    history = np.tile(weekly_pattern, 8)
    history[-3] *= 5
    assert forecast_week(history) == pytest.approx(weekly_pattern)


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (models.learn_product_recommendations, "2019-12-23", ["*"]),
        (
            models.learn_category_demand,
            "2019-12-30",
            ["category_id", "action_day", "forecast_clicks"],
        ),
    ],
)
def test_holdout_actions_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, cutoff, columns
):
    actions = read_stored_rows(awkward, "user_visit_action")
    append_source_file(
        tmp_path,
        "user_visit_action",
        [row for row in actions if (row["action_time"] or "") < cutoff],
    )
    assert_same_rows(
        *(
            collect_sorted_rows(job(spark, source).select(*columns))
            for source in (awkward, str(tmp_path))
        )
    )


def test_product_embeddings_predict_holdout_transitions(spark, sample, tmp_path):
    actions = read_stored_rows(sample, "user_visit_action")
    train_actions = [
        row for row in actions if (row["action_time"] or "") < "2019-12-16"
    ]
    append_source_file(tmp_path, "user_visit_action", train_actions)
    vectors = {
        product: np.array(vector)
        for product, vector in collect_sorted_rows(
            models.learn_product_vectors(spark, str(tmp_path))
        )
    }
    train_pairs = {frozenset(pair) for pair in count_product_transitions(train_actions)}
    assert set(vectors) == set().union(*train_pairs)
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    rng, catalog = random.Random(0), sorted(vectors)
    holdout_pairs = [
        pair
        for pair in count_product_transitions(actions)
        if frozenset(pair) not in train_pairs and set(pair) <= vectors.keys()
    ]
    closer_than_random = [
        vectors[source] @ vectors[target]
        > vectors[source] @ vectors[rng.choice(catalog)]
        for source, target in holdout_pairs
    ]
    assert np.mean(closer_than_random) > 0.7


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert JOBS[job](spark, empty).count() == 0
