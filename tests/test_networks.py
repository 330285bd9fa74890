"""Tests comparing graph and sequence algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from shoptrail.operators import pagerank, sequences, subsequences
from shoptrail.plans import journeys
from shoptrail.plans.ad_fraud import detect_click_rings
from shoptrail.plans.funnel import build_page_flow_funnel
from shoptrail.plans.networks import find_linked_accounts
from tests.brute_force import modularity, group_sorted_sessions
from tests.support import (
    make_action,
    assert_same_rows,
    make_input_df,
    collect_sorted_rows,
    make_df,
)


def reference_pagerank(transitions: Counter, iterations: int) -> list[tuple]:
    nodes = sorted({node for pair in transitions for node in pair})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), count in transitions.items():
        weights[node_index[source], node_index[target]] = count
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return list(zip(nodes, scores))


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_handles_split_hub_and_dangling_nodes(
    spark, no_broadcast, monkeypatch, iterations
):
    monkeypatch.setattr(pagerank, "_BLOCK_LINKS", 4)
    transitions = Counter(
        {(0, leaf): leaf for leaf in range(1, 30)} | {(3, 0): 1, (3, 4): 2, (40, 3): 1}
    )
    edges_df = make_df(
        spark,
        [(*pair, count) for pair, count in transitions.items()],
        "source bigint, target bigint, weight bigint",
    )
    assert_same_rows(
        collect_sorted_rows(pagerank.pagerank(edges_df, iterations)),
        reference_pagerank(transitions, iterations),
    )


def test_accounts_are_linked_transitively_through_shared_sessions(spark):
    chain = random.Random(1).sample(range(1, 41), 40)
    logins = [
        (f"s{i}", user) for i, pair in enumerate(pairwise(chain)) for user in pair
    ]
    logins += [
        ("kiosk", 50),
        ("kiosk", 51),
        ("kiosk", 52),
        ("own", 52),
        ("KIOSK", 60),
        (None, 60),
        (None, 61),
    ]
    actions_df = make_input_df(
        spark,
        "user_visit_action",
        [make_action(session_id, user_id=user) for session_id, user in logins],
    )
    components = [range(1, 41), range(50, 53), [60], [61]]
    assert collect_sorted_rows(find_linked_accounts(actions_df)) == [
        (user, component[0], len(component))
        for component in components
        for user in component
    ]


def test_synchronized_bots_form_one_ring_without_enumerating_pairs(spark):
    bot_clicks_df = spark.range(400_000).selectExpr(
        "concat('bot', id div 4) AS userid", "id % 4 AS second"
    )
    # One extra user clicks in the same second as the bots three times, and another only twice.
    other_clicks = [
        ("guest", 0),
        ("guest", 1),
        ("guest", 2),
        ("passer", 0),
        ("passer", 1),
        ("passer", 9),
    ]
    clicks_df = bot_clicks_df.union(
        make_df(spark, other_clicks, "userid string, second bigint")
    ).selectExpr(
        "userid",
        "'7' AS adid",
        "'Alba' AS city",
        "timestamp_seconds(second) AS event_time",
    )
    rings_df = (
        detect_click_rings(clicks_df)
        .groupBy("ring_id", "ring_size", "link_count")
        .count()
    )
    assert collect_sorted_rows(rings_df) == [("bot0", 100_001, 100_000, 100_001)]


def test_link_counts_are_exact_for_bots_with_varied_click_times(spark):
    rng = random.Random(4)
    click_times = {
        f"bot{i:03}": set(rng.sample(range(12), rng.randint(4, 7))) for i in range(200)
    }
    linked_pairs = [
        pair
        for pair in combinations(click_times, 2)
        if len(click_times[pair[0]] & click_times[pair[1]]) >= 3
    ]
    click_rows = [
        (bot, second) for bot, seconds in click_times.items() for second in seconds
    ]
    clicks_df = make_df(spark, click_rows, "userid string, second bigint").selectExpr(
        "userid",
        "'7' AS adid",
        "'Alba' AS city",
        "timestamp_seconds(second) AS event_time",
    )
    link_counts = Counter(bot for pair in linked_pairs for bot in pair)
    assert collect_sorted_rows(detect_click_rings(clicks_df)) == [
        (bot, "bot000", 200, link_counts[bot]) for bot in click_times
    ]


def test_session_pruning_preserves_subsequence_counts(spark, monkeypatch):
    monkeypatch.setattr(subsequences, "PATTERNS_PER_PASS", 50)
    monkeypatch.setattr(journeys, "_LONG_SESSION_STEPS", 3)
    rng = random.Random(5)
    rows = [
        make_action(
            f"s{session_index}",
            f"2019-11-26 10:00:{rng.randrange(60):02}",
            rng.choices(range(1, 6), [20, 8, 3, 2, 1])[0],
        )
        for session_index in range(40)
        for _ in range(rng.choice([2, 8, 30, 90]))
    ]
    expected = Counter()
    for session_rows in group_sorted_sessions(
        rows, lambda row: row["page_id"]
    ).values():
        for sequence in (
            pages
            for length in (2, 3, 4)
            for pages in product(range(1, 6), repeat=length)
        ):
            remaining_pages = (row["page_id"] for row in session_rows)
            expected["-".join(map(str, sequence)), len(sequence)] += all(
                page in remaining_pages for page in sequence
            )
    result_df = journeys.find_frequent_page_sequences(
        make_input_df(spark, "user_visit_action", rows), min_sessions=1, min_share=0
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*key, count) for key, count in expected.items() if count],
    )


@pytest.mark.parametrize("block_rows", [2, 13])
def test_funnel_matches_steps_across_block_and_slice_boundaries(
    spark, at_scale, monkeypatch, block_rows
):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    page_paths = [
        "".join(rng.choices("1234", [4, 2, 1, 4], k=rng.choice([1, 6, 20, 59])))
        for _ in range(60)
    ]
    rows = [
        make_action(f"s{session_index}", f"2019-11-26 10:00:{second:02}", int(page))
        for session_index, path in enumerate(page_paths)
        for second, page in enumerate(path)
    ]
    expected = [
        (
            len(steps),
            *(
                sum(bool(re.search(gap.join(steps), path)) for path in page_paths)
                for gap in (".*", "")
            ),
        )
        for steps in ("1", "12", "123")
    ]
    funnel_df = build_page_flow_funnel(
        make_input_df(spark, "user_visit_action", rows), flow=[1, 2, 3]
    )
    assert collect_sorted_rows(funnel_df.drop("step_rate")) == expected
