"""Filter URLs using explicit rules and host reputation.

Most hosts have too few labelled pages for a reliable estimate, so the fraction of good pages uses hierarchical beta
priors. A host's prior comes from the other hosts in its registered domain, a domain's from the other domains under its
public suffix, and a suffix's from the whole crawl. Each prior's strength is estimated from the variance between
siblings (empirical Bayes). A URL is allowed if its host is good with high posterior probability.

Everything here runs as Spark SQL expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    when,
)

from shoptrail.llm.quality_rules import MIN_WORDS, SYMBOL_PATTERN
from shoptrail.llm.text import WORD_PATTERN, null_to_empty
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,32};"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Prior strength as a pseudo-count of pages. The default applies when there is too little data to estimate it.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")),
        _UPPERCASE_LETTERS,
        _UPPERCASE_LETTERS.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def label_by_content(
    pages: DataFrame,
    max_symbols_per_word: float = 0.1,
    max_capitals_per_word: float = 1,
) -> DataFrame:
    """Label an unreviewed crawl heuristically, returning ``url`` and ``good``: whether the visible text of ``html`` is prose.

    A good page has at least ten words and stays within the given symbol and capital letter ratios. Null pages are not good.
    """
    visible_text = pages.select(
        "url", regexp_replace(null_to_empty("html"), _MARKUP_PATTERN, " ").alias("text")
    )
    patterns = {"words": WORD_PATTERN, "symbols": SYMBOL_PATTERN, "capitals": "[A-Z]"}
    counts = visible_text.select(
        "url",
        *(
            regexp_count("text", lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        ),
    )
    is_prose = f"symbols <= {max_symbols_per_word} * words AND capitals <= {max_capitals_per_word} * words"
    return counts.selectExpr("url", f"words >= {MIN_WORDS} AND {is_prose} AS good")


@dataclass(frozen=True)
class UrlFilter:
    """Allow or block URLs.

    ``rules`` maps patterns such as ``example.org/news/`` to ``allow`` or ``block``. A rule matches by path prefix on
    its host and all subdomains. The longest matching rule takes precedence, with ties broken by the longer host.
    If no rule matches, a URL is allowed when its host's fraction of good pages is at least ``min_reputation`` with
    probability ``confidence``, using a normal approximation to the posterior.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    min_reputation: float = 0.7
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES

    def __post_init__(self) -> None:
        if not set(self.rules.values()) <= {"allow", "block"}:
            raise ValueError("a rule must allow or block")

    def judge(self, pages: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``domain``, ``reputation`` and lower bound.

        ``labels`` has a ``url`` and a boolean ``good`` per labelled page. Null labels are ignored and rows are not
        deduplicated. A host with no labels falls back to its domain and suffix. A URL with no host has no
        reputation and is blocked. If there are no labels at all, every URL that matches no rule is blocked. Long
        URLs are not truncated, extra columns are ignored, and empty input produces no rows.
        """
        url = col("url")
        urls = pages.select(
            "page_id", url_host(url).alias("host"), url_path(url).alias("path")
        )
        host_labels = labels.select(url_host(url).alias("host"), "good")
        hosts, host_count = checkpoint_with_count(
            self.reputations(
                host_labels.unionByName(urls.select("host"), allowMissingColumns=True)
            )
        )
        reputation_verdict = when(
            col("reputation_bound") >= self.min_reputation, "allow"
        ).otherwise("block")
        return (
            lookup_join(urls, hosts, "host", "left", host_count)
            .withColumn("fit", self._fitting_rule())
            .withColumn("verdict", coalesce("fit.verdict", reputation_verdict))
            .select(
                *urls.columns,
                "fit.rule",
                "verdict",
                "domain",
                "reputation",
                "reputation_bound",
            )
        )

    def reputations(self, labels: DataFrame) -> DataFrame:
        """Return each non-empty ``host`` with its ``domain`` and the posterior mean and lower bound of its ``good`` rate."""
        aggregations = (
            count("good").alias("host_pages"),
            count_if("good").alias("host_good"),
        )
        counts = labels.groupBy("host").agg(*aggregations)
        hosts, totals = checkpoint_with_metrics(
            counts.where("host != ''").withColumns(self._ancestors()),
            pages="sum(host_pages)",
            good="sum(host_good)",
        )
        global_prior = lit(((totals["good"] or 0) + 1) / ((totals["pages"] or 0) + 2))

        def aggregate_counts(level: str, *parent_levels: str) -> DataFrame:
            sums = (
                F.sum(f"host_{metric}").alias(f"{level}_{metric}")
                for metric in ("pages", "good")
            )
            return hosts.groupBy(level, *parent_levels).agg(*sums)

        suffix_level = _Level.fit("suffix", aggregate_counts("suffix"), global_prior)
        domain_level = suffix_level.fit_below(
            "domain", aggregate_counts("domain", "suffix")
        )
        host_level = domain_level.fit_below("host", hosts.drop("suffix"))
        mean = host_level.posterior_mean()
        stddev = sqrt(mean * (1 - mean) / (host_level.strength + col("host_pages") + 1))
        lower_bound = greatest(
            mean - NormalDist().inv_cdf(self.confidence) * stddev, lit(0)
        )
        return host_level.rows.select(
            "host",
            "domain",
            mean.alias("reputation"),
            lower_bound.alias("reputation_bound"),
        )

    def _ancestors(self) -> dict[str, Column]:
        """Build the registered domain and public suffix columns. An IP address is its own domain, with an empty suffix."""
        hostname = regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
        suffix_pattern = "|".join([*map(re.escape, self.compound_suffixes), "[^.]*"])
        is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
        domain = regexp_extract(
            hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))\z", 1
        )
        suffix = regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
        return {
            "domain": when(is_ip_address, hostname).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
        }

    def _fitting_rule(self) -> Column:
        best_match = lit(None).cast("struct<rule: string, verdict: string>")
        for rule in sorted(
            self.rules, key=lambda rule: (len(rule), len(rule.partition("/")[0]))
        ):
            host, slash, path = rule.partition("/")
            is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
                "path"
            ).startswith(slash + path)
            rule_struct = struct(
                lit(rule).alias("rule"), lit(self.rules[rule]).alias("verdict")
            )
            best_match = when(is_match, rule_struct).otherwise(best_match)
        return best_match


@dataclass(frozen=True)
class _Level:
    """One hierarchy level (suffix, domain or host), with columns ``<name>_pages``, ``<name>_good`` and ``<name>_prior``."""

    name: str
    rows: DataFrame
    row_count: int
    strength: float

    @classmethod
    def fit(cls, name: str, counts: DataFrame, prior: Column) -> "_Level":
        """Estimate the prior strength by the method of moments, weighted so that large groups do not dominate.

        A beta-binomial count over n pages has variance n p (1 - p) (1 + (n - 1) / (strength + 1)).
        """
        pages_col, good_col, prior_col = (
            f"{name}_{metric}" for metric in ("pages", "good", "prior")
        )
        overdispersion_expr = f"pow({good_col} - {pages_col} * {prior_col}, 2) / nullif({pages_col} * {prior_col} * (1 - {prior_col}), 0) - 1"
        level_df, metrics = checkpoint_with_metrics(
            counts.withColumn(prior_col, prior),
            members="count(*)",
            excess=f"sum(if({pages_col} > 1, ({overdispersion_expr}) / {pages_col}, 0))",
            weight=f"sum(if({pages_col} > 1, 1 - 1 / {pages_col}, 0))",
        )
        if not metrics["weight"]:
            return cls(name, level_df, metrics["members"], _DEFAULT_STRENGTH)
        correlation = max(
            (metrics["excess"] or 0) / metrics["weight"], 1 / (_MAX_STRENGTH + 1)
        )
        return cls(
            name, level_df, metrics["members"], max(1 / correlation - 1, _MIN_STRENGTH)
        )

    def fit_below(self, name: str, counts: DataFrame) -> "_Level":
        """Fit the child level. Each child's prior excludes its own pages to avoid double counting."""
        with_parents = lookup_join(
            counts, self.rows, self.name, row_count=self.row_count
        )
        return _Level.fit(
            name,
            with_parents,
            self.posterior_mean(col(f"{name}_pages"), col(f"{name}_good")),
        )

    def posterior_mean(
        self, excluded_pages: Column | int = 0, excluded_good: Column | int = 0
    ) -> Column:
        pages, good, prior = (
            col(f"{self.name}_{metric}") for metric in ("pages", "good", "prior")
        )
        return (self.strength * prior + (good - excluded_good)) / (
            self.strength + (pages - excluded_pages)
        )
