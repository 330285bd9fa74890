"""Quality rules whose thresholds adapt to each language and source.

A symbol rate that signals junk in prose is normal in source code, and German words are longer than English ones.
Each group of documents is therefore compared with its own distribution: quantile sketches estimate its quartiles,
Tukey fences are set a multiple of the interquartile range (IQR) beyond them, and the fences are joined back to the
documents. Unlike a percentile cutoff, a fence rejects nothing in a group that has no outliers.

The sketches are DDSketches (Masson et al., 2019) stored as rows of bucket counts. They merge by addition, so the
result doesn't depend on partitioning or retries. Everything here runs as Spark SQL expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.text import WORD_PATTERN, null_to_empty
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below about 1e-9 share one bucket, which is treated as zero.
_ZERO_BUCKET = math.floor(math.log(1e-9, _BUCKET_GROWTH_FACTOR))


@dataclass(frozen=True)
class OutlierRule:
    """Flags high outliers, and low ones if ``two_sided``, in a SQL ratio of ``compute_text_metrics`` columns.

    ``min_spread`` is a lower bound on the IQR, for groups where nearly all documents have the same value.
    """

    ratio: str
    min_spread: float
    two_sided: bool = False


OUTLIER_RULES = {
    "word_length": OutlierRule("word_chars / n_words", min_spread=0.5, two_sided=True),
    "symbols": OutlierRule("n_symbols / n_words", min_spread=0.025),
    "capitals": OutlierRule("n_capitals / word_chars", min_spread=0.05),
    "duplicate_lines": OutlierRule("n_dup_lines / n_lines", min_spread=0.1),
}


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with counts computed over the full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated five-word window.
    """
    text = null_to_empty("text")
    other_columns = [name for name in df.columns if name != "text"]
    tokenized = df.select(
        *other_columns,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit("[A-Z]")).alias("n_capitals"),
    ).withColumn("windows", _hash_word_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
    }
    return tokenized.select(
        *other_columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash for each sliding window of words."""
    first_words = F.slice(
        words, 1, greatest(size(words) - (REPEAT_WINDOW_WORDS - 1), lit(0))
    )
    offsets = range(1, REPEAT_WINDOW_WORDS)
    return transform(
        first_words,
        lambda word, i: xxhash64(word, *(words[i + offset] for offset in offsets)),
    )


def _count_repeated_words(window_hashes: Column) -> Column:
    def add_coverage(acc: Column, start: Column) -> Column:
        return struct(
            start.alias("last"),
            (acc.words + least(start - acc.last, window_size)).alias("words"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        next_windows = F.slice(sorted_windows, 2, size(sorted_windows))
        pairs = zip_with(
            sorted_windows,
            next_windows,
            lambda a, b: when(a.hash == b.hash, array(a.start, b.start)),
        )
        return sort_array(flatten(array_compact(pairs)))

    window_size = lit(REPEAT_WINDOW_WORDS)
    indexed_windows = transform(
        window_hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    # Bind the sorted array to a lambda variable so that it is evaluated only once.
    starts = transform(array(sort_array(indexed_windows)), find_duplicate_starts)[0]
    covered = aggregate(
        starts,
        struct((-window_size).alias("last"), lit(0).alias("words")),
        add_coverage,
    ).words
    return when(
        size(array_distinct(window_hashes)) == size(window_hashes), 0
    ).otherwise(covered)


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Return the ``count`` of non-negative values in each logarithmic ``bucket``, per key and ``measure``."""
    buckets = [
        struct(
            lit(name).alias("measure"),
            greatest(ceil(log(_BUCKET_GROWTH_FACTOR, value)), lit(_ZERO_BUCKET))
            .cast("int")
            .alias("bucket"),
        )
        for name, value in metrics.items()
    ]
    return (
        df.select(*keys, inline(array(*buckets)))
        .groupBy(*keys, "measure", "bucket")
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is the same as sketching their combined values."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the number of ``values`` and the named quantiles, within ``RELATIVE_ERROR``, per key and ``measure``."""
    window = Window.partitionBy(*keys, "measure")
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "values": F.sum("count").over(window),
        }
    )
    return ranked.groupBy(*keys, "measure", "values").agg(
        *(
            F.min(when(col("rank") >= q * col("values"), bucket_value)).alias(name)
            for name, q in quantiles.items()
        )
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter for documents with ``text``, ``lang`` and ``source`` columns.

    A document with fewer than 10 words, or with over 20% of its words in repeated windows, is ``base_failed``. It is
    rejected and excluded from the statistics; this includes null and empty texts. Any other document is rejected if
    one of its ratios is more than ``tolerance`` IQRs beyond its group's quartiles. Ratios are noisy for short texts,
    so below the group's median length that margin scales with the inverse square root of the length.

    A (language, source) group with fewer than ``min_documents`` falls back to the merged sketch for its language,
    then to that of the corpus. A null language or source is treated as its own value. Duplicate rows each count and
    get the same result, and a ratio exactly on a fence passes. Long texts are not truncated, extra columns may have
    any name, and empty input returns no rows.
    """

    tolerance: float = 4.0
    min_documents: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``compute_text_metrics`` columns, ``base_failed``, ``kept`` and ``broken_rules``."""
        return (
            self._verdicts(docs, struct("doc_id")).select("row.doc_id", "*").drop("row")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass, with all their columns. Text metrics are computed only once."""
        return self._verdicts(docs, struct("*")).where("kept").select("row.*")

    def _verdicts(self, docs: DataFrame, row_struct: Column) -> DataFrame:
        # A struct makes the join key null-safe: structs compare equal even when their fields are null.
        keyed = docs.select(
            row_struct.alias("row"), struct("lang", "source").alias("group"), "text"
        )
        base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        doc_metrics = materialize(compute_text_metrics(keyed)).withColumn(
            "base_failed", expr(base_failed_expr)
        )
        group_quartiles, group_count = checkpoint_with_count(
            self._norms(doc_metrics.where("NOT base_failed"))
        )

        violations = [
            when(self._breaks(name, rule), lit(name))
            for name, rule in OUTLIER_RULES.items()
        ]
        broken_rules = when(col("base_failed"), array()).otherwise(
            array_compact(array(*violations))
        )
        return (
            lookup_join(doc_metrics, group_quartiles, "group", "left", group_count)
            .select(*doc_metrics.columns, broken_rules.alias("broken_rules"))
            .select(
                *doc_metrics.columns,
                expr("NOT base_failed AND size(broken_rules) = 0 AS kept"),
                "broken_rules",
            )
            .drop("group")
        )

    def _norms(self, doc_metrics: DataFrame) -> DataFrame:
        """Return each metric's ``quartiles`` per ``group``, using the most specific scope with enough documents."""
        metrics = {"length": col("n_words")} | {
            name: expr(rule.ratio) for name, rule in OUTLIER_RULES.items()
        }
        scope_expr = "explode(array(array(group.lang, group.source), array(group.lang), array())) AS scope"
        sketches = checkpoint(
            build_quantile_sketches(doc_metrics, ["group"], metrics)
        ).selectExpr("*", scope_expr)
        quartiles, scope_count = checkpoint_with_count(
            estimate_quantiles(
                merge_sketches(sketches, ["scope"]),
                ["scope"],
                {"low": 0.25, "mid": 0.5, "high": 0.75},
            )
            .where(f"values >= {self.min_documents} OR size(scope) = 0")
            .groupBy("scope")
            .agg(
                expr(
                    "map_from_entries(collect_list((measure, (low, mid, high)))) AS quartiles"
                )
            )
        )
        candidates = lookup_join(
            sketches.select("group", "scope").distinct(),
            quartiles,
            "scope",
            row_count=scope_count,
        )
        return candidates.groupBy("group").agg(
            expr("max_by(quartiles, size(scope)) AS quartiles")
        )

    def _breaks(self, name: str, rule: OutlierRule) -> Column:
        ratio = expr(rule.ratio)
        quartiles = col("quartiles")[name]
        length_factor = sqrt(
            greatest(col("quartiles")["length"].mid / col("n_words"), lit(1))
        )
        margin = (
            self.tolerance
            * greatest(quartiles.high - quartiles.low, lit(rule.min_spread))
            * length_factor
        )
        too_high = ratio > quartiles.high + margin
        return (
            too_high | (ratio < quartiles.low - margin) if rule.two_sided else too_high
        )
