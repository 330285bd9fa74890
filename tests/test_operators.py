"""Test the generic operators against brute-force results on random data with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, floor, lead

from shoptrail.operators import cooccurrence
from shoptrail.operators.communities import find_communities
from shoptrail.operators.components import connected_components
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.joins import asof_join, can_broadcast, lookup_join
from shoptrail.operators.markov import compute_expected_rewards
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.runs import build_activity_spans, merge_spans
from shoptrail.operators.sequences import (
    with_global_rank,
    with_running_total,
    with_neighbours,
)
from shoptrail.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows, make_df


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def generate_events(dice: random.Random, count: int) -> list[tuple]:
    """Generate ``(key, time, value)`` rows, unique on ``(key, time)``, with about half on one hot key."""
    key_times = {
        (dice.choice(["hot", f"k{dice.randint(0, 30)}"]), dice.randint(-150, 150))
        for _ in range(count)
    }
    return [(key, time, dice.randint(-9, 9)) for key, time in sorted(key_times)]


@pytest.fixture
def events(spark, dice):
    return make_df(
        spark, generate_events(dice, 400), "key string, time bigint, value bigint"
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_neighbours_match_window_function(events, width):
    offsets = {"next": ("value", 1), "third": ("time", 3), "earlier": ("value", -2)}
    window = Window.partitionBy("key").orderBy("time")
    expected_df = events.withColumns(
        {
            name: lead(column, offset).over(window)
            for name, (column, offset) in offsets.items()
        }
    )
    assert collect_sorted_rows(
        with_neighbours(events, ["key"], ["time"], floor(col("time") / width), offsets)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("width", [1, 20])
def test_running_totals_match_window_function(events, width):
    expected_df = events.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY key ORDER BY time)",
        "sum(value) OVER (PARTITION BY key)",
    )
    actual_df = with_running_total(
        events, ["key"], ["time"], floor(col("time") / width), "value"
    )
    assert collect_sorted_rows(
        actual_df.select(*events.columns, "running", "total")
    ) == collect_sorted_rows(expected_df)


def test_global_rank_matches_brute_force(events):
    sorted_rows = sorted(
        collect_sorted_rows(events), key=lambda row: (-row[2], row[0], row[1])
    )
    running_totals = list(accumulate(row[2] for row in sorted_rows))
    expected = [
        (*row, index + 1, running_totals[index], running_totals[-1])
        for index, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_global_rank(events, [desc("value"), "key", "time"], "value")
        ),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_row(spark, events, dice, forward):
    right_rows = generate_events(dice, 60)

    def find_nearest(key, time):
        candidates = [
            (ts, value)
            for right_key, ts, value in right_rows
            if right_key == key and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    right_df = make_df(spark, right_rows, "key string, time bigint, price bigint")
    joined_df = asof_join(events, right_df, ["key"], "time", 10, forward).select(
        "key", "time", "match.time", "match.price"
    )
    assert_same_rows(
        joined_df.collect(),
        [
            (key, time, *find_nearest(key, time))
            for key, time, _ in collect_sorted_rows(events)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys(spark, no_broadcast, how):
    # Keys 3, 4 and null each account for a quarter of the rows. Key 3 is in the lookup table; key 4 is not.
    facts_df = spark.range(400_000).selectExpr(
        "element_at(array(3, 4, NULL, id), int(id % 4) + 1) AS key"
    )
    lookup_df = spark.range(0, 1000, 3).selectExpr("id AS key", "-id AS label")
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert "_salt" in get_query_plan(joined_df) and "Union" not in get_query_plan(
        joined_df
    )
    checksum_exprs = ["count(*)", "sum(hash(*))"]
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == facts_df.join(lookup_df, "key", how).selectExpr(*checksum_exprs).first()
    )


def test_can_broadcast_accounts_for_string_length(spark):
    dfs = [
        spark.range(100).selectExpr("id", f"repeat('x', {length}) AS label")
        for length in (10, 200_000)
    ]
    assert [can_broadcast(df, row_count=100) for df in dfs] == [True, False]


def test_top_n_with_and_without_ties(spark):
    counts_df = make_df(
        spark, [("g", count) for count in (5, 4, 3, 3, 1)], "key string, count int"
    )
    row_counts = [
        top_n_per_group(counts_df, ["key"], [desc("count")], n, ties).count()
        for n, ties in [(3, True), (3, False), (None, False)]
    ]
    assert row_counts == [4, 3, 5]


def test_gap_equal_to_threshold_does_not_split_span(spark):
    clicks_df = make_df(
        spark,
        [("u", "a", time) for time in (-1, 9, 19, 19, 30)],
        "key string, item string, time bigint",
    )
    spans_df = merge_spans(
        build_activity_spans(clicks_df, "key", "item", "time", 10), "key", "item", 10
    )
    assert collect_sorted_rows(spans_df) == [
        ("u", 1, -1, 19, "a", 4),
        ("u", 2, 30, 30, "a", 1),
    ]


@pytest.mark.parametrize("large_group", [1, 8, 1000])
@pytest.mark.parametrize("min_shared", [1, 3])
def test_cooccurrence_is_exact_for_any_large_group_threshold(
    spark, dice, monkeypatch, large_group, min_shared
):
    monkeypatch.setattr(cooccurrence, "_TILE_SIDE", 7)
    groups = [
        (dice.sample(range(40), size), dice.choice([1, 1, 1, 2, 3]))
        for size in [40, 35, 30, 12, *[1, 2, 3, 5] * 8]
    ]
    pair_weights = Counter()
    for members, weight in groups:
        pair_weights.update(dict.fromkeys(combinations(sorted(members), 2), weight))
    rows = [
        (member, group, weight)
        for group, (members, weight) in enumerate(groups)
        for member in members
    ]
    members = make_df(spark, rows, "member bigint, group bigint, weight bigint")
    expected = [
        (*pair, weight) for pair, weight in pair_weights.items() if weight >= min_shared
    ]
    assert_same_rows(
        collect_sorted_rows(
            cooccurrence.find_cooccurring_pairs(members, min_shared, large_group)
        ),
        expected,
    )


def test_cooccurrence_avoids_pair_explosion_for_large_groups(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "id div 2 AS member", "id % 2 AS group", "1L AS weight"
    )
    small_groups_df = spark.range(100_000).selectExpr(
        "id AS member", "2 + id div 2 AS group", "1L AS weight"
    )
    pairs_df = cooccurrence.find_cooccurring_pairs(
        large_groups_df.union(small_groups_df), 3
    )
    assert collect_sorted_rows(pairs_df.groupBy("shared", expr("b - a")).count()) == [
        (3, 1, 50_000)
    ]


@pytest.mark.parametrize("least", [0.3, 0.5, 1])
def test_similar_sets_match_brute_force_jaccard(spark, dice, least):
    sets = [{0, *dice.sample(range(14), dice.randint(1, 12))} for _ in range(80)]
    sets.append(set(max(sets, key=len)))
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 4
        and len(set_a & set_b) / len(set_a | set_b) >= least
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_similar_sets(
                make_df(spark, rows, "set_id bigint, element bigint"), least, 4
            )
        ),
        expected,
    )


def test_frequent_itemsets_match_brute_force(spark, dice):
    baskets = [
        (
            sorted(dice.sample(range(20), dice.choice([1, 2, 4, 6, 15]))),
            dice.randint(1, 2),
        )
        for _ in range(30)
    ]
    support_counts = Counter()
    for items, weight in baskets:
        for size in (2, 3, 4):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    rows = [
        (basket, weight, item)
        for basket, (items, weight) in enumerate(baskets)
        for item in items
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, rows, "basket bigint, weight bigint, item bigint"), 6, 4
    )
    assert_same_rows(
        collect_sorted_rows(itemsets_df),
        [row for row in support_counts.items() if row[1] >= 6],
    )


def test_connected_components_on_long_chain_and_star(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    members = defaultdict(set)
    for node, component, size in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        members[component, size].add(node)
    assert members == {
        (0, 300): set(chain),
        (1000, 101): {2000, *range(1000, 1100)},
        (5000, 2): {5000, 5001},
    }


def test_community_detection_recovers_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 2) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 30, 1) for clique in cliques]
    communities = find_communities(
        make_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert collect_sorted_rows(communities.members.select("node", "community")) == [
        (node, clique[0]) for clique in cliques for node in clique
    ]
    assert communities.modularity == pytest.approx(150 / 155 - 1 / 5)


def test_markov_chain_expected_rewards(spark):
    # State 1 almost always self-loops. State 2 wins 30% of the time and returns to state 1 with probability 0.001.
    transitions = [(1, 1, 999_999, 0), (1, 2, 1, 0), (2, 1, 1, 0), (2, None, 999, 300)]
    transitions_df = make_df(
        spark,
        transitions,
        "state bigint, next_state bigint, weight bigint, wins bigint",
    )
    expected_steps = (1 + 1000) / 0.999
    assert_same_rows(
        collect_sorted_rows(
            compute_expected_rewards(
                transitions_df, {"chance": "wins", "steps": "weight"}
            )
        ),
        [
            (1, 10**6, 300 / 999, expected_steps + 10**6),
            (2, 1000, 300 / 999, expected_steps),
        ],
    )
