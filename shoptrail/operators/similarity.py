"""Set similarity self-join for finding near-duplicate sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.operators.cooccurrence import generate_member_pairs
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

_ELEMENTS_PER_PART = 512


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Return exactly the pairs of sets ``a < b`` with a Jaccard ``similarity`` of at least ``min_similarity``.

    ``members`` has one row per ``set_id`` and ``element``; ``shared`` is the size of a pair's intersection.

    This uses the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search"
    (2007). Two similar sets must share one of their less frequent elements, so only those generate
    candidate pairs. An element found in nearly every set, such as a bot, generates no candidates, but
    still counts when the candidates are verified against their full sets.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    numerator, denominator = Fraction(str(min_similarity)).as_integer_ratio()

    def meets_threshold(overlap: str, size_a: str, size_b: str) -> str:
        return f"({overlap}) * {numerator + denominator} >= ({size_a} + {size_b}) * {numerator}"

    members = checkpoint(members)
    set_sizes, set_count = checkpoint_with_count(
        members.groupBy("set_id")
        .agg(expr("count(*) AS size"))
        .where(col("size") >= min_size)
    )
    element_frequencies, element_count = checkpoint_with_count(
        members.groupBy("element").agg(expr("count(*) AS spread"))
    )
    members_with_size = lookup_join(members, set_sizes, "set_id", row_count=set_count)
    members = checkpoint(
        lookup_join(
            members_with_size, element_frequencies, "element", row_count=element_count
        )
    )

    # The cutoff is the lowest element frequency at which the set's suffix is too short to match on its own.
    suffix_too_short = f"rest * {denominator} < size * {numerator} OR NOT {meets_threshold('rest', 'size', str(min_size))}"
    cutoffs = (
        members.groupBy("set_id", "size", "spread")
        .count()
        .selectExpr(
            "*", "size - sum(count) OVER (PARTITION BY set_id ORDER BY spread) AS rest"
        )
        .where(suffix_too_short)
        .groupBy("set_id")
        .agg(expr("min(spread) AS cutoff"), expr("max(rest) AS rest"))
    )
    prefix_elements = lookup_join(
        members, checkpoint(cutoffs), "set_id", row_count=set_count
    ).where("spread <= cutoff")
    # All shared elements up to the lower cutoff are counted, so only that set's suffix can add to the overlap.
    suffix_bound_expr = "if(a.cutoff <= b.cutoff, a.rest, b.rest) AS unseen"
    candidates = (
        generate_member_pairs(
            prefix_elements, "element", "spread", ["set_id", "size", "cutoff", "rest"]
        )
        .where(meets_threshold("least(a.size, b.size)", "a.size", "b.size"))
        .selectExpr(
            "a.set_id AS a",
            "b.set_id AS b",
            "a.size",
            "a.size + b.size AS sizes",
            suffix_bound_expr,
        )
        .groupBy("a", "b", "size", "sizes", "unseen")
        .count()
        .where(meets_threshold("count + unseen", "sizes", "0"))
    )
    # Salt large sets for verification so that joining their elements to their candidates doesn't run in one task.
    salt_count = f"ceil(size / {_ELEMENTS_PER_PART})"
    salted_elements = members.selectExpr(
        "set_id AS a", f"pmod(xxhash64(element), {salt_count}) AS part", "element"
    )
    return (
        candidates.selectExpr(
            "a", "b", "sizes", f"explode(sequence(0, {salt_count} - 1)) AS part"
        )
        .join(salted_elements, ["a", "part"])
        .join(
            members.selectExpr("set_id AS b", "element"), ["b", "element"], "left_semi"
        )
        .groupBy("a", "b", "sizes")
        .agg(expr("count(*) AS shared"))
        .where(meets_threshold("shared", "sizes", "0"))
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS similarity")
    )
