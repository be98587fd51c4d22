"""Simple, unoptimized Python reference implementations that the tests compare against."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

# (plural suffix, singular suffix) pairs for regular English nouns.
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]
STOP_WORDS = [
    "the",
    "and",
    "they",
    "but",
    "wouldn",
    "wouldn't",
    "will",
    "does",
    "we",
    "the",
]
NOUNS = (
    "ad axe axis base basis box church city doe glass glasses mouse tower will wolf woman x "
    "man-of-war data datum leaf leave"
).split()
LEMMA_EXCEPTIONS = [
    ("mice", "mouse"),
    ("mice", "mouse"),
    ("axes", "axis"),
    ("bases", "basis"),
    ("bases", "base"),
    ("leaves", "unlisted"),
    ("data", "axis"),
    ("exes", "x"),
    ("warships", "man-of-war"),
    ("either", "wolf"),
    ("either", "city"),
]

Weights = dict[str, float]


def lemma(token: str) -> str:
    """Lemmatize a token using the word lists above."""
    irregular = [base for form, base in LEMMA_EXCEPTIONS if form == token]
    regular = [
        token[: -len(suffix)] + base
        for suffix, base in NOUN_SUFFIX_RULES
        if token.endswith(suffix)
    ]
    candidates = [word for word in [token, *(irregular or regular)] if word in NOUNS]
    return min(
        candidates, key=lambda word: (len(word), word != token, word), default=token
    )


def tokenize(text: str | None) -> list[str]:
    """Lowercase the text and extract a-z tokens, skipping URLs and HTML tags."""
    without_urls = " ".join(re.split(r"(?:http|www\.)\S+", (text or "").lower()))
    return [token for token in re.findall(r"<[^>\n]*>|([a-z]+)", without_urls) if token]


def clean(text: str | None) -> str:
    """Tokenize, drop short tokens and stop words, and lemmatize using the word lists above."""
    tokens = (
        token for token in tokenize(text) if len(token) >= 3 and token not in STOP_WORDS
    )
    return " ".join(map(lemma, tokens))


def count_terms(text: str | None, max_words: int = 2) -> Counter:
    """Return the term frequency of each n-gram in the text."""
    words = re.findall(r"\w{2,}", text or "")
    return Counter(
        " ".join(words[start : start + length])
        for length in range(1, max_words + 1)
        for start in range(len(words) - length + 1)
    )


def fit_idf(texts: list[str], max_words: int = 2, max_terms: int = 50_000) -> Weights:
    """Fit a vocabulary and return the IDF of each term."""
    doc_freq, corpus_freq = Counter(), Counter()
    for text in texts:
        counts = count_terms(text, max_words)
        doc_freq.update(counts.keys())
        corpus_freq.update(counts)
    ranked = sorted(
        (term for term in doc_freq if doc_freq[term] >= 3),
        key=lambda term: (-corpus_freq[term], term),
    )
    return {
        term: math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
        for term in ranked[:max_terms]
    }


def compute_tfidf(text: str | None, idf: Weights, max_words: int = 2) -> Weights:
    """Return the L2-normalized TF-IDF weights of a text, sorted by term."""
    counts = sorted(count_terms(text, max_words).items())
    raw_weights = {
        term: (1 + math.log(tf)) * idf[term] for term, tf in counts if term in idf
    }
    norm = math.hypot(*raw_weights.values())
    return {term: weight / norm for term, weight in raw_weights.items()}


def margin(weights: Weights, coef: Weights, intercept: float) -> float:
    """Compute a linear model's margin for one example."""
    return intercept + sum(weight * coef[term] for term, weight in weights.items())


def fit_naive_bayes(
    examples: list[tuple[int, Weights]], idf: Weights
) -> tuple[Weights, float]:
    """Fit naive Bayes with additive smoothing of 0.1 and return the coefficients and intercept."""
    sums = [dict.fromkeys(idf, 0.1), dict.fromkeys(idf, 0.1)]
    for label, weights in examples:
        for term, weight in weights.items():
            sums[label][term] += weight
    fake_total, real_total = (sum(class_sums.values()) for class_sums in sums)
    coef = {
        t: math.log(sums[1][t] / real_total) - math.log(sums[0][t] / fake_total)
        for t in idf
    }
    label_counts = Counter(label for label, _ in examples)
    return coef, math.log(label_counts[1] / label_counts[0])


def objective(
    examples: list[tuple[int, Weights]],
    coef: Weights,
    intercept: float,
    hinge: bool,
    cost: float,
) -> tuple[float, float]:
    """Return the L2-regularized squared hinge or logistic loss, and its gradient norm."""
    loss = sum(c * c for c in coef.values()) / 2 + hinge * intercept**2 / 2
    gradient = defaultdict(float, coef | {None: hinge * intercept})
    for label, weights in examples:
        sign = 2 * label - 1
        signed_margin = sign * margin(weights, coef, intercept)
        loss += cost * (
            max(0, 1 - signed_margin) ** 2
            if hinge
            else math.log1p(math.exp(-signed_margin))
        )
        derivative = (
            -2 * max(0, 1 - signed_margin)
            if hinge
            else -1 / (1 + math.exp(signed_margin))
        )
        for term, weight in (weights | {None: 1.0}).items():
            gradient[term] += cost * sign * derivative * weight
    return loss, math.hypot(*gradient.values())


def fit_newton(
    examples: list[tuple[int, Weights]], idf: Weights, hinge: bool, cost: float
) -> tuple[Weights, float]:
    """Minimize the training objective using Newton's method on the examples' Gram matrix."""
    term_index = {term: index for index, term in enumerate(idf)}
    features = np.zeros((len(examples), len(idf)))
    for row, (_, weights) in enumerate(examples):
        features[row, [term_index[term] for term in weights]] = list(weights.values())
    signs = np.array([2.0 * label - 1 for label, _ in examples])
    augmented_gram = np.column_stack([features @ features.T, np.ones(len(signs))])

    # The parameters are one dual coefficient per example, followed by the intercept.
    params = np.zeros(len(signs) + 1)
    intercept_constraint = np.append(np.ones(len(signs)), -1.0 * hinge)
    for _ in range(50):
        signed_margins = signs * (augmented_gram @ params)
        neg_gradient = (
            2 * np.maximum(0, 1 - signed_margins)
            if hinge
            else 1 / (1 + np.exp(signed_margins))
        )
        curvature = (
            2.0 * (signed_margins < 1) if hinge else neg_gradient * (1 - neg_gradient)
        )
        residual = np.append(
            params[:-1] - cost * signs * neg_gradient, intercept_constraint @ params
        )
        if np.abs(residual).max() < 1e-9:
            return dict(zip(idf, params[:-1] @ features)), params[-1]
        jacobian = (
            np.eye(*augmented_gram.shape) + cost * curvature[:, None] * augmented_gram
        )
        params -= np.linalg.solve(np.vstack([jacobian, intercept_constraint]), residual)
    raise AssertionError("Newton's method did not converge")


def roc_points(rows: list[tuple[int, float]]) -> list[tuple[float, int, int]]:
    """Return (threshold, fp, tp) for each distinct margin in (label, margin) rows, descending."""
    counts, points, fp, tp = Counter(rows), [], 0, 0
    for threshold in sorted({score for _, score in rows}, reverse=True):
        fp = fp + counts[0, threshold]
        tp = tp + counts[1, threshold]
        points.append((threshold, fp, tp))
    return points


def pairwise_auc(rows: list[tuple[int, float]]) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    fake, real = (
        np.array([score for label, score in rows if label == target])
        for target in (0, 1)
    )
    if not len(fake) or not len(real):
        return None
    return float(
        np.mean([(score > fake).mean() + (score == fake).mean() / 2 for score in real])
    )
