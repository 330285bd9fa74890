"""Global and per-group top-N rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, rank, row_number

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int | None,
    ties: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, or all rows for ``None``, with a 1-based rank in column ``name``.

    With ``ties``, tied rows share a rank and are all kept. Spark limits each group to ``n`` rows per
    task before the shuffle, so a skewed group costs no more than a small one.
    """
    rank_expr = rank() if ties else row_number()
    ranked = df.withColumn(
        name, rank_expr.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked if n is None else ranked.where(f"{name} <= {int(n)}")


def top_labels_per_group(
    counts: DataFrame, keys: Sequence[str], label_col: str, n: int
) -> DataFrame:
    """Return each group's ``total`` and top ``n`` ``leaders``, an array of ``(label, count)`` by descending count.

    ``counts`` has one row per group and label, with a ``count`` column. Ties are broken by ascending label.
    Each group is sorted in one task, so labels should be a low-cardinality dimension such as city.
    """
    ranked = top_n_per_group(
        counts, keys, [desc("count"), label_col], None, name="place"
    )
    top_labels_expr = f"sort_array(collect_list(struct(place, {label_col} AS label, count)) FILTER (WHERE place <= {int(n)}))"
    return ranked.groupBy(*keys).agg(
        expr("sum(count) AS total"), expr(f"{top_labels_expr} AS leaders")
    )
