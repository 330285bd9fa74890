"""Test approximate distinct counts against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from shoptrail.jobs import ads
from shoptrail.plans.ad_audience import (
    REACH_SKETCH_BITS,
    build_daily_reach_sketches,
    estimate_reach,
)
from shoptrail.plans.ad_log import get_valid_ad_clicks
from shoptrail.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact: int, rel_tolerance: float = 0.05, of: int | None = None):
    return pytest.approx(
        exact, abs=max(rel_tolerance * (exact if of is None else of), 2)
    )


def collect_clicks(spark, source: str) -> list[tuple]:
    return collect_sorted_rows(
        get_valid_ad_clicks(read_table(spark, source, "ads_log")).select(
            "adid", "event_day", "userid"
        )
    )


def test_ad_reach_is_within_tolerance(spark, source):
    users_by_ad_day = defaultdict(list)
    for ad, day, user in collect_clicks(spark, source):
        users_by_ad_day[ad, day].append(user)

    def get_trailing_week_users(ad, day) -> set:
        return {
            user
            for days_ago in range(7)
            for user in users_by_ad_day.get((ad, day - timedelta(days_ago)), [])
        }

    expected = [
        (
            *key,
            len(users),
            approx_count(len(set(users))),
            approx_count(len(get_trailing_week_users(*key))),
        )
        for key, users in sorted(users_by_ad_day.items())
    ]
    assert collect_sorted_rows(ads.approx_ad_reach(spark, source)) == expected


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    clicks_df = spark.range(600_000).selectExpr(
        "'ad' AS adid",
        "date_add(DATE '2019-12-01', int(id div 300000)) AS event_day",
        "string(id % 400000) AS userid",
    )
    sketches_df = build_daily_reach_sketches(clicks_df)
    # Allow one byte per register, plus a header.
    assert all(
        len(row.users) <= 2**REACH_SKETCH_BITS + 64 for row in sketches_df.collect()
    )
    assert [row[3:] for row in collect_sorted_rows(estimate_reach(sketches_df))] == [
        (approx_count(300_000), approx_count(300_000)),
        (approx_count(300_000), approx_count(400_000)),
    ]


def test_audience_overlap_is_within_tolerance(spark, source):
    click_counts = Counter()
    users_by_ad = defaultdict(set)
    for ad, _, user in collect_clicks(spark, source):
        click_counts[ad] += 1
        users_by_ad[ad].add(user)
    top_ads = sorted(click_counts, key=lambda ad: (-click_counts[ad], ad))[:20]
    expected = [
        (
            a,
            b,
            approx_count(union_size),
            approx_count(len(users_by_ad[a] & users_by_ad[b]), 0.02, of=union_size),
        )
        for a, b in combinations(sorted(top_ads), 2)
        for union_size in [len(users_by_ad[a] | users_by_ad[b])]
    ]
    assert (
        collect_sorted_rows(ads.approx_ad_audience_overlap(spark, source)) == expected
    )
