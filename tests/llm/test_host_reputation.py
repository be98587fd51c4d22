"""Test URL rules and empirical-Bayes host reputation. All hosts are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgauge.llm import frames, urls
from newsgauge.llm.host_reputation import beta_quantile, host_reputation, classify_urls
from newsgauge.llm.queries import URL_RULES
from tests.llm import corpora

PAGES_SCHEMA = "url string, is_bad boolean"


def make_pages(host, bad, good, unlabelled=0):
    return [
        (f"http://{host}/", label)
        for label in [True] * bad + [False] * good + [None] * unlabelled
    ]


def test_extracts_host_and_path_and_matches_longest_rule(frame):
    expected = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "://": ("", "", None),
        "http://A.COM": ("a.com", "", None),
        "http://a.com?x=/en/": ("a.com", "", None),
        "http://É.com/X#y://z": ("É.com", "/X", "com/"),
        "http://example.com/en/1?q": ("example.com", "/en/1", "example.com/en/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://net/fr/\n": ("net", "/fr/\n", "net/fr/"),
        "http://a.net/FR/": ("a.net", "/FR/", None),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None),
    }
    host = urls.extract_host(F.col("url"))
    path = urls.extract_path(F.col("url"))
    rule = urls.match_url_rule(host, path, URL_RULES)["rule"]
    result = frame([(url,) for url in expected], "url string").select(
        "url", host, path, rule
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


def test_extracts_registered_domain_and_public_suffix(frame):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "user@news.paper.co.uk.:8080": ("paper.co.uk", "co.uk"),
        "10.0.0.1": ("10.0.0.1", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    domain_cols = urls.extract_domain_and_suffix(
        F.col("host"), urls.COMMON_PUBLIC_SUFFIXES
    )
    result = frame([(host,) for host in expected], "host string").select(
        "host", *domain_cols
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize("level", [0.05, 0.5, 0.95])
def test_beta_quantiles_match_simulation(level):
    alpha, beta = np.array(
        [[1, 1], [0.05, 3], [0.5, 0.5], [2, 30], [40, 0.3], [3e6, 1e6]]
    ).T
    samples = np.random.default_rng(0).beta(alpha, beta, (1_000_000, len(alpha)))
    expected = np.quantile(samples, level, axis=0)
    assert beta_quantile(alpha, beta, level) == pytest.approx(expected, abs=0.003)


def test_shrinkage_estimates_have_lower_error_than_raw_rates(frame):
    rng, rows, true_rates = random.Random(1), [], {}
    for domain in range(40):
        mean = rng.betavariate(1, 2)
        for host_index in range(8):
            host = f"h{host_index}.d{domain}.{['org', 'net'][domain % 2]}"
            true_rates[host] = rng.betavariate(30 * mean + 0.01, 30 * (1 - mean) + 0.01)
            bad = sum(rng.random() < true_rates[host] for _ in range(5))
            rows += make_pages(host, bad, 5 - bad)
    result = host_reputation(frame(rows, PAGES_SCHEMA)).toPandas()
    expected = result.host.map(true_rates)
    raw_rates = result.bad_pages / result.labelled_pages
    assert ((result.bad_rate - expected) ** 2).mean() < 0.5 * (
        (raw_rates - expected) ** 2
    ).mean()
    assert 0.88 < (expected >= result.bad_rate_bound).mean() < 1


def test_verdicts_use_domain_prior_unless_overridden_by_rule(documents, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rows = [(None, True), (None, None), ("", False), ("http://" + "x" * 50_000, None)]
    for i in range(6):
        rows += make_pages(f"h{i}.spam.org", 19, 1) + make_pages(
            f"h{i}.news.org", 1, 19
        )
    rows += make_pages("new.spam.org", 0, 0, 2) + make_pages("unlucky.news.org", 1, 0)
    docs = documents(rows, PAGES_SCHEMA).withColumn("Verdict", F.lit(1))
    rules = [
        urls.UrlRule("allow", "h0.spam.org", "/"),
        urls.UrlRule("block", "h0.news.org", "/"),
    ]
    classified_df = classify_urls(docs, rules)
    assert classified_df.columns[:-6] == [
        "url",
        "is_bad",
        *corpora.CONFLICTING_COLUMN_NAMES,
    ]

    actual = classified_df.collect()
    assert corpora.sort_rows([row[:2] for row in actual]) == corpora.sort_rows(rows)
    spam_hosts = {f"{name}.spam.org" for name in ("h1", "h2", "h3", "h4", "h5", "new")}
    assert {row.host for row in actual if row.verdict == "block"} == spam_hosts | {
        "h0.news.org"
    }


@pytest.mark.parametrize(
    "rows", [[], make_pages("a.org", 0, 0, 2)], ids=["empty", "unlabelled"]
)
def test_allows_all_urls_without_labels(frame, rows):
    classified_df = classify_urls(frame(rows, PAGES_SCHEMA)).select(
        "verdict", "bad_rate"
    )
    assert classified_df.collect() == [("allow", 0.5)] * len(rows)


def reference_posteriors(counts):
    """Return the posterior (alpha, beta) for each hierarchy path, given its (bad, total) counts."""
    if () in counts:
        bad, total = counts[()]
        return {(): (bad + 1, total - bad + 1)}
    groups = {path[:-1]: [] for path in counts}
    for path, (bad, total) in counts.items():
        groups[path[:-1]] += [(bad, total)] if total else []

    excess = max_excess = 0
    for group in (group for group in groups.values() if len(group) > 1):
        group_bad, size = map(sum, zip(*group))
        rate = group_bad / size
        variance = rate * (1 - rate) * size / (size - 1)
        sum_of_squares = sum(total * (bad / total - rate) ** 2 for bad, total in group)
        excess += sum_of_squares - variance * (len(group) - 1)
        max_excess += variance * (
            size - sum(total**2 for _, total in group) / size - len(group) + 1
        )
    correlation = min(max(excess / max_excess, 0.001), 0.5) if max_excess else 0.1

    def discount(bad, total):
        return np.array([bad, total]) / (1 + max(total - 1, 0) * correlation)

    parent_counts = {
        parent: sum((discount(*child) for child in group), np.zeros(2))
        for parent, group in groups.items()
    }
    parent_posteriors = reference_posteriors(parent_counts)
    posteriors = {}
    for path, (bad, total) in counts.items():
        alpha, beta = parent_posteriors[path[:-1]]
        others_bad, others_total = np.array([alpha, alpha + beta]) - discount(
            bad, total
        )
        prior_strength = (
            (1 - correlation) * others_total / (1 + correlation * others_total)
        )
        prior_bad = prior_strength * others_bad / others_total
        posteriors[path] = prior_bad + bad, prior_strength - prior_bad + total - bad
    return posteriors


def test_posteriors_match_recursive_reference(frame):
    rng, counts = random.Random(3), {}
    for suffix, base_rate in {"com": 0.1, "net": 0.5, "org": 0.3}.items():
        for domain, offset in enumerate(rng.uniform(0, 0.3) for _ in range(6)):
            for host in range(rng.randint(1, 5)):
                total, rate = rng.choice(
                    [0, 1, 5, 60]
                ), base_rate + offset + rng.uniform(0, 0.2)
                bad = sum(rng.random() < rate for _ in range(total))
                counts[suffix, f"d{domain}", f"h{host}"] = bad, total
    host_paths = {".".join(path[::-1]): path for path in counts}
    host_pages = (
        make_pages(host, bad, size - bad, 1)
        for host, (bad, size) in zip(host_paths, counts.values())
    )
    actual = host_reputation(
        frame([page for pages in host_pages for page in pages], PAGES_SCHEMA)
    ).collect()

    expected = reference_posteriors(counts)
    assert len(actual) == len(counts)
    for row in actual:
        alpha, beta = expected[host_paths[row.host]]
        samples = np.random.default_rng(0).beta(alpha, beta, 50_000)
        assert row.bad_rate == pytest.approx(alpha / (alpha + beta))
        assert row.bad_rate_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)
