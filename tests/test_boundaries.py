"""Boundary and tie-breaking tests with hand-computed expected results."""

import datetime as dt

import pytest

from shoptrail.jobs import ads, models, tasks, visitors
from shoptrail.plans.robots import BotThresholds
from tests.support import make_action, append_source_file, epoch_ms, collect_sorted_rows

MONDAY = dt.datetime(2019, 12, 2)
DAY = 86_400


def timestamp_at(seconds: float) -> dt.datetime:
    return MONDAY + dt.timedelta(seconds=seconds)


def make_action_at(seconds: int, session_id: str | None = "s", **columns) -> dict:
    return make_action(session_id, str(timestamp_at(seconds)), **columns)


def make_ad_log(*clicks: tuple) -> list[tuple]:
    """Build ad log records from ``(seconds, area, userid, adid)`` tuples, with arrival time equal to event time."""
    return [
        (
            record_id,
            0,
            timestamp_at(seconds),
            f"{epoch_ms(timestamp_at(seconds))} {area} Alba {user} {ad}",
        )
        for record_id, (seconds, area, user, ad) in enumerate(clicks)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options: dict | None = None, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            append_source_file(tmp_path, table, rows)
        return collect_sorted_rows(job(spark, str(tmp_path), **(options or {})))

    return run_job


def test_payment_attribution_uses_inclusive_24_hour_window_and_breaks_ties_by_latest_record(
    run,
):
    payments = [
        make_action_at(DAY, user_id=user, pay_category_ids="1") for user in (1, 2, 3, 3)
    ]
    clicks = make_ad_log(
        (0, "N", 1, "in"),
        (-0.001, "N", 2, "out"),
        (DAY, "N", 3, "first"),
        (DAY, "N", 3, "second"),
    )
    assert run(
        ads.ad_payment_attribution, ads_log=clicks, user_visit_action=payments
    ) == [
        ("first", 1, 0, 0, None),
        ("in", 1, 1, 1, DAY),
        ("out", 1, 0, 0, None),
        ("second", 1, 1, 1, 0),
    ]


def test_search_attribution_uses_inclusive_30_minute_window_and_breaks_ties_by_smallest_keyword(
    run,
):
    rows = [make_action_at(0, search_keyword=keyword) for keyword in ("b", " A ", "a")]
    rows += [
        make_action_at(seconds, click_product_id=5) for seconds in (-1, 0, 1800, 1801)
    ]
    assert run(visitors.search_click_through, user_visit_action=rows) == [
        ("a", 1, 1, 2, 1.0),
        ("b", 1, 0, 0, 0.0),
    ]


def test_sliding_window_excludes_clicks_exactly_24_hours_old(run):
    clicks = [(0, "N", user, 7) for user in ("in", "out") for _ in range(60)]
    clicks += [(DAY - 0.001, "N", "in", 7), (DAY, "N", "out", 7)]
    assert run(ads.ad_sliding_day_offenders, ads_log=make_ad_log(*clicks)) == [
        ("in", "7", 61, timestamp_at(DAY - 0.001), 61)
    ]


def test_area_hopping_uses_inclusive_10_minute_window_and_breaks_ties_by_record_order(
    run,
):
    click_times = {"in": (0, 0, 0, 600), "out": (0, 0, 0, 600.001)}
    clicks = [
        (seconds, area, user, 7)
        for user in click_times
        for seconds, area in zip(click_times[user], "NSNS")
    ]
    assert run(ads.ad_area_hopping, ads_log=make_ad_log(*clicks)) == [
        ("in", 3, 0, 4, 2)
    ]


def test_ban_applies_only_above_threshold_and_starts_on_next_tick(run):
    clicks = (
        [(0, "N", "five", 7)] * 5
        + [(0, "N", "six", 7)] * 6
        + [(2.999, "N", "six", 8), (3, "N", "six", 8)]
    )
    reviews = [("five", False, MONDAY), ("six", True, MONDAY)]
    actual = run(
        ads.ban_threshold_sweep,
        {"thresholds": [4, 5, 6]},
        ads_log=make_ad_log(*clicks),
        fraud_reviews=reviews,
    )
    assert actual == [(4, 2, 1, 1, 1), (5, 1, 1, 1, 0), (6, 0, 0, 0, 0)]


def test_cohort_week_starts_on_monday_at_midnight(run):
    rows = [
        make_action_at(-1, user_id=1),
        make_action_at(-1, user_id=2),
        make_action_at(0, user_id=1, pay_category_ids=""),
        make_action_at(0, user_id=3),
    ]
    previous_week = timestamp_at(-7 * DAY).date()
    current_week = MONDAY.date()
    expected = [
        (previous_week, 0, 2, 2, 0, 1.0),
        (previous_week, 1, 2, 1, 1, 0.5),
        (current_week, 0, 1, 1, 0, 1.0),
    ]
    assert run(visitors.retention_cohorts, user_visit_action=rows) == expected


def test_rolling_active_user_windows_span_exactly_7_and_30_days(run):
    rows = [make_action_at(day * DAY, user_id=day) for day in (0, 6, 7, 29, 30)]
    counts = [
        row[2:4] for row in run(visitors.active_users_rolling, user_visit_action=rows)
    ]
    assert counts == [(1, 1), (2, 2), (2, 3), (1, 4), (2, 4)]


def test_bots_are_flagged_only_above_thresholds_and_minute_window_crosses_hour_boundary(
    spark, run, tmp_path
):
    rows = [make_action_at(seconds, "fast") for seconds in (3599, 3600, 3658)]
    rows += [
        make_action_at(seconds, "human", click_product_id=1)
        for seconds in (3599, 3600, 3659)
    ]
    rows += [make_action_at(seconds, "long") for seconds in (0, 3600, DAY)]
    rows += [
        make_action("broad", "never", click_product_id=product) for product in (0, 1, 2)
    ] + [make_action_at(0, None)]
    options = {
        "limits": BotThresholds(2, 2, 1),
        "target": str(tmp_path / "out"),
        "store_human_actions": True,
    }
    assert run(visitors.robot_sessions, options, user_visit_action=rows) == [
        ("broad", 3, 0, 0, 2, False, False, True, True),
        ("fast", 3, 3, 2, 0, True, False, False, True),
        ("human", 3, 2, 2, 1, False, False, False, False),
        ("long", 3, 1, 3, 0, False, True, False, True),
    ]
    human_actions_df = spark.read.parquet(
        str(tmp_path / "out" / "human_actions.parquet")
    )
    assert collect_sorted_rows(human_actions_df.groupBy("session_id").count()) == [
        (None, 1),
        ("human", 3),
    ]


def test_ban_periods_are_start_inclusive_and_may_be_adjacent_or_empty(run):
    changes = [
        (0, False),
        (10, True),
        (15, True),
        (20, False),
        (20, True),
        (20, False),
        (20, True),
    ]
    edits = [
        (edit_id, "u", banned, timestamp_at(seconds))
        for edit_id, (seconds, banned) in enumerate(changes)
    ]
    clicks = make_ad_log(
        *((seconds, "N", "u", 7) for seconds in (9.999, 10, 19.999, 20, DAY, DAY))
    )
    assert run(ads.blacklist_history, blacklist_edits=edits, ads_log=clicks) == [
        ("u", 1, timestamp_at(10), timestamp_at(20), 2),
        ("u", 2, timestamp_at(20), timestamp_at(20), 0),
        ("u", 3, timestamp_at(20), None, 3),
    ]


def test_suggestions_require_three_users_and_split_prefixes_on_code_points(run):
    rows = [
        make_action_at(0, user_id=user, search_keyword=keyword)
        for user, keyword in enumerate(["😀 A", " 😀  a", "😀 a "])
    ]
    rows += [make_action_at(0, user_id=user, search_keyword="😀") for user in (1, 2, 2)]
    expected = [(prefix, "😀 a", 3, 1) for prefix in ("😀", "😀 ", "😀 a")]
    assert run(visitors.search_suggestions, user_visit_action=rows) == expected


@pytest.mark.parametrize("days", [1, 14])
def test_demand_forecast_trains_on_clicks_of_any_age(run, days):
    rows = [
        make_action_at((i % days - 70) * DAY, click_category_id=1) for i in range(700)
    ]
    assert all(
        row[4] > 1 for row in run(models.learn_category_demand, user_visit_action=rows)
    )


def test_task_page_flow_ignores_unrelated_params(run):
    params = [
        '{"targetPageFlow":"1,2","x":{"k":1,"k":2}}',
        '{"targetPageFlow":[0,1,2,3],"x":{"k":1,"k":2}}',
    ]
    task_rows = [(f"task {i}", params_json) for i, params_json in enumerate(params)]
    steps = run(
        tasks.task_page_jump_ratio,
        task_conditions=task_rows,
        user_visit_action=[make_action_at(0), make_action_at(1, page=2)],
    )
    assert steps == [("task 0", 1, 2, 1, 1, 1.0)]
