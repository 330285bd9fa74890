"""Pairs of members that frequently co-occur in the same groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.session import task_count
from shoptrail.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

LARGE_GROUP_THRESHOLD = 64
_TILE_SIDE = 512


def generate_member_pairs(
    members: DataFrame, group: str, size: str, payload: list[str]
) -> DataFrame:
    """Return one row per pair of members in a group, as structs ``a`` and ``b`` of the ``payload`` columns.

    Callers should pre-filter ``members``. Each group's self-join is split by its ``size`` into bounded
    tiles that are distributed across tasks. The first payload column orders each pair.
    """
    member_col = payload[0]
    block_count = f"int(ceil({size} / {_TILE_SIDE}))"
    member_block = f"int(pmod(xxhash64({member_col}), {block_count}))"
    all_blocks = f"explode(sequence(0, {block_count} - 1))"
    payload_struct = f"struct({', '.join(payload)})"
    left = members.selectExpr(
        group,
        f"{member_block} AS tile_row",
        f"{all_blocks} AS tile_column",
        f"{payload_struct} AS a",
    )
    right = members.selectExpr(
        group,
        f"{all_blocks} AS tile_row",
        f"{member_block} AS tile_column",
        f"{payload_struct} AS b",
    )
    # The join fans out, so pin the partition count to stop its small inputs from reducing parallelism.
    partition_count = task_count(members.sparkSession)
    join_keys = [group, "tile_row", "tile_column"]
    pairs = left.repartition(partition_count, *join_keys).join(
        right.repartition(partition_count, *join_keys).hint("merge"), join_keys
    )
    return pairs.where(f"a.{member_col} < b.{member_col}").select("a", "b")


def find_cooccurring_pairs(
    members: DataFrame,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return exactly the pairs ``a < b`` whose total common group weight, ``shared``, is at least ``min_shared``.

    ``members`` has one row per ``member`` and ``group``, with the group's ``weight`` of 1 or more.

    Prefix filtering avoids expanding large groups into pairs. Each member's largest groups are deferred
    while their total weight stays below ``min_shared``. A qualifying pair is still generated from its
    smallest common group, and the deferred groups are then looked up for the candidate pairs only.
    """
    members, max_group_size = _filter_eligible_members(members, min_shared)
    if max_group_size <= large_group_threshold:
        return _count_cooccurrences(members).where(col("shared") >= min_shared)

    large_group_members = members.where(col("size") > large_group_threshold)
    deferred_groups, deferred_count = checkpoint_with_count(
        top_n_per_group(
            large_group_members, ["member"], [desc("size"), "group"], min_shared - 1
        )
        .withColumn(
            "weight_so_far",
            F.sum("weight").over(Window.partitionBy("member").orderBy("rank")),
        )
        .where(col("weight_so_far") < min_shared)
        .groupBy("member")
        .agg(expr("collect_list(group) AS aside"))
    )

    def with_deferred_groups(df: DataFrame, member_col: str) -> DataFrame:
        lookup = deferred_groups.selectExpr(
            f"member AS {member_col}", f"aside AS aside_{member_col}"
        )
        joined = lookup_join(
            df, lookup, member_col, "left", deferred_count * min_shared
        )
        return joined.withColumn(
            f"aside_{member_col}", expr(f"coalesce(aside_{member_col}, array())")
        )

    candidates = checkpoint(
        _count_cooccurrences(
            with_deferred_groups(members, "member").where(
                "NOT array_contains(aside_member, group)"
            )
        )
    )
    memberships_to_check = (
        with_deferred_groups(with_deferred_groups(candidates, "a"), "b")
        .selectExpr("*", "explode_outer(array_union(aside_a, aside_b)) AS group")
        .where(f"group IS NOT NULL OR shared >= {min_shared}")
        .selectExpr(
            "a",
            "b",
            "shared",
            "group",
            "if(array_contains(aside_a, group), b, a) AS member",
        )
    )
    return (
        memberships_to_check.join(large_group_members, ["group", "member"], "left")
        .groupBy("a", "b")
        .agg(expr("max(shared) + coalesce(sum(weight), 0) AS shared"))
        .where(col("shared") >= min_shared)
    )


def _filter_eligible_members(
    members: DataFrame, min_shared: int
) -> tuple[DataFrame, int]:
    """Return the rows that could form a qualifying pair, with their group ``size``, and the maximum size."""
    members, row_count = checkpoint_with_count(members)
    group_sizes = (
        members.groupBy("group").agg(expr("count(*) AS size")).where("size > 1")
    )
    group_sizes, group_count = checkpoint_with_count(group_sizes)
    members_with_size = lookup_join(
        members, group_sizes, "group", row_count=group_count
    )
    frequent_members = (
        members_with_size.groupBy("member")
        .agg(expr("sum(weight) AS total"))
        .where(col("total") >= min_shared)
    )
    eligible, metrics = checkpoint_with_metrics(
        lookup_join(
            members_with_size,
            frequent_members.select("member"),
            "member",
            "left_semi",
            row_count,
        ),
        largest="coalesce(max(size), 0)",
    )
    return eligible, metrics["largest"]


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    return (
        generate_member_pairs(members, "group", "size", ["member", "weight"])
        .selectExpr("a.member AS a", "b.member AS b", "a.weight")
        .groupBy("a", "b")
        .agg(expr("sum(weight) AS shared"))
    )
