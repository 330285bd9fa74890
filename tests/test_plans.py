"""Test the physical plan properties that reports rely on to scale."""

import re

import pytest
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans import ad_bans, tasks
from shoptrail.plans.actions import filter_actions
from shoptrail.plans.ad_log import get_valid_ad_clicks
from shoptrail.sources.tables import read_table
from tests.support import get_query_plan


def test_fraud_cost_plan_has_no_sort_or_window(spark, awkward):
    fraud_cost_df = ad_bans.compute_fraud_cost_per_ad(
        get_valid_ad_clicks(read_table(spark, awkward, "ads_log"))
    )
    assert not re.search("Sort|Window", get_query_plan(fraud_cost_df))


def test_top_n_with_ties_applies_group_limit_before_shuffle(spark):
    top_n_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 3 AS key"),
        ["key"],
        ["id"],
        3,
        ties=True,
    )
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", get_query_plan(top_n_df)
    )
