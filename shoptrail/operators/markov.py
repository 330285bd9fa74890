"""Expected total rewards of an absorbing Markov chain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_TOLERANCE = 1e-12


def compute_expected_rewards(
    transitions: DataFrame, rewards: Mapping[str, str]
) -> DataFrame:
    """Return each ``state`` with its total ``weight`` and its expected rewards until absorption.

    ``transitions`` has one row per ``state`` and ``next_state``, which is null on absorption. Transition
    probabilities are proportional to ``weight``. ``rewards`` maps each output column to the input column
    holding a transition's reward multiplied by its weight.

    The transition matrix is squared until the unabsorbed probability is negligible, so the iteration
    count is logarithmic in walk length.
    """
    transitions = checkpoint(transitions)
    reward_sums = [expr(f"sum({column}) AS {name}") for name, column in rewards.items()]
    # Collapse self-loops into one step to preserve precision for states that a bot rarely leaves.
    exit_weight = expr("sum(if(state <=> next_state, 0, weight)) AS exits")
    states, state_count = checkpoint_with_count(
        transitions.groupBy("state").agg(
            expr("sum(weight) AS weight"), exit_weight, *reward_sums
        )
    )
    outgoing = lookup_join(
        transitions.where("state != next_state"),
        states.select("state", "exits"),
        "state",
        row_count=state_count,
    )

    # After n steps, a row holds the probability of being in next_state or, if that is null, the accumulated rewards.
    walks = outgoing.selectExpr(
        "state", "next_state", "weight / exits AS _chance"
    ).unionByName(
        states.selectExpr("state", *(f"{name} / exits AS {name}" for name in rewards)),
        allowMissingColumns=True,
    )
    value_cols = ["_chance", *rewards]
    while True:
        walks, metrics = checkpoint_with_metrics(
            walks.groupBy("state", "next_state").agg(
                *(F.sum(name).alias(name) for name in value_cols)
            ),
            size="count(*)",
            going="coalesce(sum(_chance), 0)",
        )
        accumulated_rewards = walks.where("next_state IS NULL")
        if metrics["going"] < _TOLERANCE:
            return states.select("state", "weight").join(
                accumulated_rewards.select("state", *rewards), "state"
            )
        walk_prefixes = walks.where("next_state IS NOT NULL").selectExpr(
            "state AS _origin", "next_state AS state", "_chance AS _reach"
        )
        squared = lookup_join(
            walk_prefixes, walks, "state", row_count=metrics["size"]
        ).selectExpr(
            "_origin AS state",
            "next_state",
            *(f"_reach * {name} AS {name}" for name in value_cols),
        )
        walks = accumulated_rewards.unionByName(squared)
