"""Test URL rules on handwritten cases and host reputation on simulated crawls. All hosts and pages are synthetic."""

import re

import numpy as np
from pyspark.sql.functions import isnotnull

from shoptrail.llm import jobs
from shoptrail.llm.host_reputation import UrlFilter, label_by_content
from tests.llm.corpus import corpus_table, generate_prose
from tests.support import get_query_plan, collect_sorted_rows, read_stored_rows, make_df

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}
OUTCOME_SCHEMA = "url string, good boolean"


def make_pages_df(spark, urls):
    return corpus_table(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?q=/en/#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?next=/es/": ("example.org", "", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "a/b://Ä.COM/de/\n://c#d": ("Ä.com", "/de/\n://c", "com/de/", "block"),
        "file:///etc": ("", "/etc", None, "block"),
        f"http://{'a.' * 20_000}org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    verdicts = UrlFilter(RULES).judge(
        make_pages_df(spark, cases), make_df(spark, [], OUTCOME_SCHEMA)
    )
    assert [row[1:5] for row in collect_sorted_rows(verdicts)] == list(cases.values())
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(verdicts))


def test_sparse_hosts_shrink_toward_domain_and_suffix_priors(spark, at_scale):
    outcomes = [
        (f"http://h{host}.site{site}.co.uk/", True)
        for site in range(8)
        for host in range(4)
    ] * 10
    outcomes += [
        (f"http://h{host}.site{site}.test/", False)
        for site in range(4)
        for host in range(4)
    ] * 10
    outcomes += [(f"http://h{host}.farm.co.uk/", False) for host in range(4)] * 10
    outcomes += [
        ("http://slip.site0.co.uk/", False),
        (None, True),
        ("http://new.site0.co.uk/", None),
    ]
    outcomes += [("http://slip.site0.co.uk/", True)] * 3 + [
        ("http://rogue.site1.co.uk/", False)
    ] * 60
    expected = {
        "http://h0.site2.co.uk/": ("allow", "site2.co.uk"),
        "http://slip.site0.co.uk/": ("allow", "site0.co.uk"),
        "http://rogue.site1.co.uk/": ("block", "site1.co.uk"),
        "http://user@new.site3.co.uk.:8080/": ("allow", "site3.co.uk"),
        "http://new.farm.co.uk/": ("block", "farm.co.uk"),
        "http://new.test/": ("block", "new.test"),
        "http://192.0.2.1/": ("block", "192.0.2.1"),
    }
    verdicts = UrlFilter(min_reputation=0.5).judge(
        make_pages_df(spark, expected), make_df(spark, outcomes, OUTCOME_SCHEMA)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts.select("page_id", "verdict", "domain"))
    ] == list(expected.values())


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(6, 3, 40).repeat(15)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    labels = rng.random((len(true_rates), 6)) < true_rates[:, None]
    hosts = [f"h{i:03}.d{i // 15}.test" for i in range(len(true_rates))]
    rows = [
        (host, good)
        for host, host_labels in zip(hosts, labels.tolist())
        for good in host_labels
    ]
    reputations = collect_sorted_rows(
        UrlFilter().reputations(make_df(spark, rows, "host string, good boolean"))
    )
    means, lower_bounds = np.array([row[2:] for row in reputations]).T
    assert np.mean((means - true_rates) ** 2) < 0.4 * np.mean(
        (labels.mean(axis=1) - true_rates) ** 2
    )
    assert 0.88 < np.mean(true_rates >= lower_bounds) < 0.995


def test_pages_are_labelled_by_visible_text(spark):
    text = generate_prose(0, 40)
    pages = {
        f"<p>{text}</p><script>{'a && b || ' * 99}</script><!-- {'#' * 99} -->&amp;": True,
        f"<p>{text.replace(' ', '$$ ')}</p>": False,
        text.upper(): False,
        f"<style>{text}": False,
        None: False,
    }
    labelled = label_by_content(
        corpus_table(
            spark, "pages", [(0, str(i), html) for i, html in enumerate(pages)]
        )
    )
    assert [good for _, good in collect_sorted_rows(labelled)] == list(pages.values())


def test_preserves_row_count_for_empty_and_duplicate_input(spark):
    for rows in ([], [(None, "http://a.test/", None)] * 2):
        pages = corpus_table(spark, "pages", rows)
        assert UrlFilter().judge(pages, label_by_content(pages)).count() == len(rows)


def test_job_returns_verdict_for_every_page(spark, sample):
    verdicts = jobs.url_verdicts(spark, sample)
    assert [row[0] for row in collect_sorted_rows(verdicts)] == sorted(
        row["page_id"] for row in read_stored_rows(sample, "pages")
    )
    verdict_by_rule = dict(
        collect_sorted_rows(
            verdicts.where(isnotnull("rule")).select("rule", "verdict").distinct()
        )
    )
    assert verdict_by_rule == RULES | {"com/fr/": "allow"}
