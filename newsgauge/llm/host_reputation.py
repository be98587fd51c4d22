"""URL filtering by empirical-Bayes host reputation.

Most hosts have too few labelled pages for a reliable estimate. Each host's bad-page rate is
therefore shrunk towards its registered domain's rate, the domain's towards its suffix's, and the
suffix's towards the global rate. Each level is a beta-binomial model whose prior strength is
estimated from the variance between siblings (Kleinman, 1973).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace, materialize
from newsgauge.llm import frames, urls

_LEVELS = ("host", "domain", "suffix", "root")

# The intraclass correlation of outcomes within a child is 1 / (prior strength + 1).
_MIN_CORRELATION = 0.001
_DEFAULT_CORRELATION = 0.1
_MAX_CORRELATION = 0.5


def host_reputation(
    pages: DataFrame,
    *,
    url: str = "url",
    outcome: str = "is_bad",
    confidence: float = 0.95,
    public_suffixes: Collection[str] = urls.COMMON_PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return one row per host with the posterior estimate of its bad-page rate.

    The output columns are ``host``, ``domain``, ``suffix``, ``labelled_pages``, ``bad_pages``,
    ``bad_rate`` (the posterior mean) and ``bad_rate_bound`` (the lower credible bound at the given
    confidence). ``outcome`` is true for a bad page and null for an unlabelled one; hosts without
    labels fall back to their prior. Duplicate rows are all counted. URLs without a host are grouped
    under the host ''.
    """
    is_bad = F.col(outcome).cast("boolean")
    domain, suffix = urls.extract_domain_and_suffix(F.col("host"), public_suffixes)
    host_counts = (
        pages.select(
            urls.extract_host(F.col(url)).alias("host"), is_bad.alias("is_bad")
        )
        .groupBy("host")
        .agg(F.count("is_bad").alias("total"), F.count_if("is_bad").alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix, "root": F.lit(0)})
    )

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    with frames.phases(pages.sparkSession) as scratch:
        reputation = _add_posteriors(
            host_counts, list(pairwise(_LEVELS)), scratch
        ).select(
            "host",
            "domain",
            "suffix",
            F.col("total").alias("labelled_pages"),
            F.col("bad").alias("bad_pages"),
            (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("bad_rate"),
            lower_bound("alpha", "beta").alias("bad_rate_bound"),
        )
        return materialize(reputation, "host-reputation")


def classify_urls(
    pages: DataFrame,
    rules: Iterable[urls.UrlRule] = (),
    *,
    url: str = "url",
    outcome: str = "is_bad",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Collection[str] = urls.COMMON_PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule determines the verdict. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_rate`` with the given confidence, and allowed otherwise.

    All rows are preserved, including duplicates, and empty input yields empty output. A null URL
    has an empty host and path, and URLs are never truncated. Input columns with the same name as an
    added column are replaced.
    """
    reputation = host_reputation(
        pages,
        url=url,
        outcome=outcome,
        confidence=confidence,
        public_suffixes=public_suffixes,
    ).select("host", "bad_rate", "bad_rate_bound")
    parsed = frames.pack_row(
        pages,
        urls.extract_host(F.col(url)).alias("host"),
        urls.extract_path(F.col(url)).alias("path"),
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    classified = (
        frames.skew_join(
            parsed, reputation, "host", F.col("row").cast("string"), "inner"
        )
        .withColumn("match", urls.match_url_rule(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.col("match.rule"))
        .withColumn("verdict", F.coalesce("match.verdict", reputation_verdict))
    )
    return frames.unpack_row(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def _add_posteriors(
    counts: DataFrame, hierarchy: list[tuple[str, str]], scratch: ScratchSpace
) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` to one level's ``bad`` and ``total`` counts.

    ``hierarchy`` lists the (child, parent) column pairs from this level up to the root.
    """
    bad, total = F.col("bad"), F.col("total")
    if not hierarchy:
        return counts.withColumns({"alpha": bad + 1.0, "beta": total - bad + 1.0})

    child, parent = hierarchy[0]
    counts = scratch.store(counts, f"{child}-outcomes")
    correlation = _estimate_intraclass_correlation(counts, parent)
    # Pages within a child are correlated; downweight them so a large child cannot dominate siblings.
    weight = 1 / (1 + F.greatest(total - 1, F.lit(0)) * correlation)
    counts = counts.withColumn("salt", frames.compute_salt(child))
    parents = counts.groupBy(*(level for _, level in hierarchy)).agg(
        F.sum(weight * bad).alias("bad"),
        F.sum(weight * total).alias("total"),
        frames.salt_bitmask_agg(F.col("salt")).alias("salts"),
    )
    parents = _add_posteriors(parents, hierarchy[1:], scratch).select(
        parent, "alpha", "beta", "salts"
    )

    # The prior excludes the child's own pages, and is weaker when the parent estimate is uncertain.
    effective_count = F.col("alpha") + F.col("beta") - weight * total
    prior_mean = (F.col("alpha") - weight * bad) / effective_count
    prior_strength = 1 / (correlation + (1 - correlation) / (effective_count + 1)) - 1
    return counts.join(frames.explode_salts(parents), [parent, "salt"]).withColumns(
        {
            "alpha": prior_strength * prior_mean + bad,
            "beta": prior_strength * (1 - prior_mean) + total - bad,
        }
    )


def _estimate_intraclass_correlation(counts: DataFrame, parent: str) -> float:
    """Estimate the intraclass correlation from sibling overdispersion by the method of moments."""
    bad = F.col("bad").cast("double")
    total = F.col("total").cast("double")
    parent_stats = (
        counts.filter(total > 0)
        .groupBy(parent)
        .agg(
            (F.count("*") - 1).alias("degrees"),
            F.sum(bad * bad / total).alias("bad_squares"),
            F.sum(total * total).alias("total_squares"),
            F.sum(bad).alias("bad"),
            F.sum(total).alias("total"),
        )
        .filter(F.col("degrees") > 0)
    )
    variance = bad * (total - bad) / (total * (total - 1))
    excess = F.col("bad_squares") - bad * bad / total - variance * F.col("degrees")
    max_excess = variance * (total - F.col("total_squares") / total - F.col("degrees"))
    estimate = parent_stats.agg(F.try_divide(F.sum(excess), F.sum(max_excess))).first()[
        0
    ]
    if estimate is None:
        return _DEFAULT_CORRELATION
    return min(max(estimate, _MIN_CORRELATION), _MAX_CORRELATION)


def beta_quantile(alpha: np.ndarray, beta: np.ndarray, level: float) -> np.ndarray:
    """Compute quantiles of beta distributions, accurate to about three decimal places.

    The log-odds density is smooth and unimodal. It is integrated numerically on a grid that is fine
    near the mode and coarse in the tails.
    """
    alpha, beta = alpha[:, None], beta[:, None]
    scale = np.minimum(np.sqrt(1 / alpha + 1 / beta), 4)
    edges = np.log(alpha / beta) + scale * np.sinh(np.linspace(-9, 9, 361))
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
    cum_mass = np.cumsum(mass, axis=1)

    target_mass = level * cum_mass[:, -1]
    rows = np.arange(len(cum_mass))
    bins = (cum_mass < target_mass[:, None]).sum(axis=1)
    left_weight = (cum_mass[rows, bins] - target_mass) / mass[rows, bins]
    log_odds = (
        left_weight * edges[rows, bins] + (1 - left_weight) * edges[rows, bins + 1]
    )
    return np.exp(-np.logaddexp(0, -log_odds))
