"""Test small examples against hand-computed results."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from shoptrail.plans import ad_bans, ad_counts, ad_log, funnel, tasks
from shoptrail.plans.actions import AudienceFilter, filter_actions
from tests.support import (
    make_action,
    epoch_ms,
    make_input_df,
    collect_sorted_rows,
    make_df,
)

NOON = dt.datetime(2019, 12, 25, 12)


@pytest.fixture
def actions(spark):
    def make_timestamp(second: int) -> str:
        return f"2019-11-26 10:00:0{second}"

    rows = [
        make_action("s1", make_timestamp(0), 1, click_category_id=1),
        make_action("s1", make_timestamp(1), 2, click_category_id=12),
        make_action("s1", make_timestamp(2), 3, order_category_ids="1,12"),
        make_action("s1", make_timestamp(3), 9, pay_category_ids="12,3"),
        make_action("s_2", make_timestamp(0), 1, user_id=2, click_category_id=12),
        make_action(
            "s_2",
            make_timestamp(1),
            9,
            user_id=2,
            click_category_id=1,
            order_category_ids="3",
        ),
        make_action("s_2", make_timestamp(2), 2, user_id=2, order_category_ids="12"),
        make_action("s3", make_timestamp(0), 2, user_id=3),
        make_action("s3", make_timestamp(0), 1, user_id=3, click_category_id=3),
        make_action(None, None, 50, user_id=4),
    ]
    return make_input_df(spark, "user_visit_action", rows)


@pytest.fixture
def users(spark):
    return make_input_df(
        spark,
        "user_info",
        [
            {"user_id": user_id, "age": age}
            for user_id, age in [(1, 20), (2, 50), (3, 51)]
        ],
    )


@pytest.fixture
def adults(actions, users):
    return filter_actions(actions, users, AudienceFilter(start_age=20, end_age=50))


@pytest.mark.parametrize(
    ("audience", "kept"),
    [
        (AudienceFilter(), 9),
        (AudienceFilter("", "", "", ""), 9),
        (AudienceFilter(start_age="50"), 5),
        (AudienceFilter(end_age=0), 0),
        (AudienceFilter("2019-11-26", "2019-11-26"), 9),
        (AudienceFilter(start_date="2019-11-27"), 0),
    ],
)
def test_audience_filter_has_optional_bounds_and_excludes_unregistered_users(
    actions, users, audience, kept
):
    assert filter_actions(actions, users, audience).count() == kept


def test_funnel_matches_consecutive_pages_across_hour_boundaries(spark):
    filler_rows = [
        make_action("s", f"2019-11-26 {hour}:30:{second:02}", 9)
        for hour in (10, 12)
        for second in range(30)
    ]
    page_views = [("10:59:59", 1), ("11:20:00", 2), ("11:20:00", 2), ("12:00:00", 3)]
    actions = make_input_df(
        spark,
        "user_visit_action",
        filler_rows
        + [make_action("s", f"2019-11-26 {time}", page) for time, page in page_views],
    )
    assert collect_sorted_rows(funnel.build_page_flow_funnel(actions, [1, 2, 2, 3]))[
        -1
    ] == (4, 1, 1, 1.0)
    assert collect_sorted_rows(funnel.build_page_flow_funnel(actions, [1, 2, 3]))[
        -1
    ] == (3, 1, 0, 1.0)


def test_invalid_tasks_have_reject_reasons(spark):
    params = [
        "{}",
        "{",
        '{"startAge": 3}',
        '{"endAge": "adult", "targetPageFlow": "1,2"}',
    ]
    tasks_df = make_input_df(spark, "task_conditions", zip("abcd", params))
    reasons = [
        [row.reject_reason for row in validate(tasks_df).collect()]
        for validate in (tasks.task_conditions, tasks.task_flows)
    ]
    assert reasons == [
        [None, "not_a_json_object", "value_is_not_text", "bad_age_bound"],
        ["no_page_flow", "not_a_json_object", "no_page_flow", None],
    ]


def make_clicks_df(spark, *clicks: tuple[int, str, str]):
    """Build a clicks DataFrame from ``(seconds after noon, user, ad)`` tuples. Arrival time equals event time."""
    times = [NOON + dt.timedelta(seconds=offset) for offset, _, _ in clicks]
    lines = [
        f"{epoch_ms(time)} North Alba {user} {ad}"
        for time, (_, user, ad) in zip(times, clicks)
    ]
    return ad_log.get_valid_ad_clicks(
        make_input_df(
            spark,
            "ads_log",
            [
                (record_id, 0, *record)
                for record_id, record in enumerate(zip(times, lines))
            ],
        )
    )


def test_ban_starts_after_threshold_crossing_tick_and_covers_all_ads_and_days(spark):
    clicks_df = make_clicks_df(
        spark,
        *[(0, "u1", "a1"), (0, "u2", "a1")] * 2,
        (3, "u1", "a1"),
        (5, "u1", "a1"),
        (6, "u1", "a2"),
        (6, "u2", "a2"),
        (86400, "u1", "a1"),
        (86400, "u2", "a1"),
    )
    rule = ad_bans.BanRule(threshold=2)
    assert collect_sorted_rows(
        clicks_df.exceptAll(ad_bans.admitted_clicks(clicks_df, rule)).select(
            "record_id"
        )
    ) == [(6,), (8,)]
    assert collect_sorted_rows(ad_bans.build_ad_blacklist(clicks_df, rule)) == [
        ("u1", NOON + dt.timedelta(seconds=6), 4, 2)
    ]


def test_top_ads_break_ties_by_lexicographic_ad_id(spark):
    clicks_df = make_clicks_df(
        spark, *[(0, "u", ad) for ad in ("9", "10", "2", "2", "99")]
    )
    assert collect_sorted_rows(
        ad_counts.get_daily_top_ads(clicks_df).select("rank", "adid")
    ) == [(1, "2"), (2, "10"), (3, "9")]


def test_trend_is_chronological_across_midnight(spark):
    midnight = 12 * 3600
    clicks_df = make_clicks_df(
        spark, (midnight, "u", "7"), (midnight - 1, "u", "7"), (midnight - 60, "u", "7")
    )
    assert collect_sorted_rows(
        ad_counts.build_ad_trends(ad_counts.count_clicks_per_minute(clicks_df))
    ) == [("7", 3, '[{"23:59":2},{"00:00":1}]')]


def test_window_and_slide_durations_are_configurable(spark):
    windows_df = ad_counts.ad_click_trend(
        make_clicks_df(spark, (61, "u", "7")), window_minutes=60, slide_minutes=30
    )
    assert collect_sorted_rows(windows_df) == [
        (NOON + dt.timedelta(minutes=end_offset), "7", "12:01", 1)
        for end_offset in (30, 60)
    ]


def test_ad_log_format_and_parse_round_trip(spark, awkward):
    clicks_df = ad_log.get_valid_ad_clicks(
        spark.read.parquet(f"{awkward}/ads_log.parquet")
    )
    lines_df = ad_log.format_ad_log(clicks_df).select(
        "record_id", "shard", "arrival_time", "value"
    )
    assert collect_sorted_rows(
        ad_log.get_valid_ad_clicks(lines_df)
    ) == collect_sorted_rows(clicks_df)


@pytest.mark.parametrize("city", ["New Alba", "", None])
def test_format_rejects_fields_that_are_empty_or_contain_spaces(spark, city):
    clicks_df = make_clicks_df(spark, (0, "u", "7")).withColumn(
        "city", lit(city).cast("string")
    )
    with pytest.raises(PySparkException, match="city is empty or holds a space"):
        ad_log.format_ad_log(clicks_df).collect()


def test_merge_offenders_is_idempotent(spark):
    clicks_df = make_clicks_df(
        spark, *[(0, "u1", "a"), (0, "u2", "a")] * 3, (0, "u3", "a")
    )
    blacklist_df = make_df(
        spark,
        [(user, "edit", 0) for user in ("u2", "u3")],
        "userid string, origin string, peak_count bigint",
    )
    merged_df = ad_bans.merge_offenders(blacklist_df, clicks_df, threshold=2)
    assert collect_sorted_rows(merged_df) == [
        ("u1", "clicks", 3),
        ("u2", "both", 3),
        ("u3", "edit", 1),
    ]
    assert collect_sorted_rows(
        ad_bans.merge_offenders(merged_df, clicks_df, threshold=2)
    ) == collect_sorted_rows(merged_df)
