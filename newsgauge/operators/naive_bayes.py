"""Multinomial naive Bayes on TF-IDF weights.

Per-class sums are the model's sufficient statistics. They take one aggregation, scale with the
vocabulary size, and are additive across folds and streaming micro-batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import collect_bounded, coalesce_input_splits
from newsgauge.functions.verdicts import FAKE, REAL
from newsgauge.operators.scoring import LinearModel

# Sentinel term id for document counts. As an array index, it selects the last column.
DOC_COUNT_TERM_ID = -1


def aggregate_class_sums(examples: DataFrame, *class_cols: str) -> DataFrame:
    """Sum weights into ``total`` per class and ``term_id``; DOC_COUNT_TERM_ID counts documents."""
    term_weights = F.arrays_zip(
        F.concat("features.term_ids", F.lit([DOC_COUNT_TERM_ID])),
        F.concat("features.weights", F.lit([1.0])),
    )
    weights_df = examples.select(
        *class_cols, F.inline(term_weights).alias("term_id", "weight")
    )
    return (
        coalesce_input_splits(weights_df)
        .groupBy(*class_cols, "term_id")
        .agg(F.sum("weight").alias("total"))
    )


def collect_class_sums(
    sums_df: DataFrame, num_features: int, **cardinalities: int
) -> np.ndarray:
    """Collect ``aggregate_class_sums`` output into a dense array.

    Each keyword argument names a class column and gives its cardinality.
    """
    totals = np.zeros((*cardinalities.values(), num_features + 1))
    table = collect_bounded(sums_df, totals.size, "class sums")
    for name, count in cardinalities.items():
        if not set(table[name].unique().to_pylist()) <= set(range(count)):
            raise ValueError(f"every {name} must lie between 0 and {count - 1}")
    totals[tuple(table[name].to_numpy() for name in (*cardinalities, "term_id"))] = (
        table["total"]
    )
    return totals


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes trainer. Additive smoothing applies to terms only, not to the class priors."""

    smoothing: float = 0.1

    def log_probabilities(self, totals: np.ndarray) -> np.ndarray:
        """Return the log probability of each term for each class."""
        smoothed = totals[:, :DOC_COUNT_TERM_ID] + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    def from_sums(self, totals: np.ndarray) -> LinearModel:
        """Build a binary model whose margin is the log odds of label 1."""
        doc_counts = totals[:, DOC_COUNT_TERM_ID]
        if not doc_counts.all():
            raise ValueError("training needs examples of both labels")
        log_probability = self.log_probabilities(totals)
        return LinearModel(
            log_probability[REAL] - log_probability[FAKE],
            math.log(doc_counts[REAL] / doc_counts[FAKE]),
            {"smoothing": self.smoothing},
        )

    def fit(self, examples: DataFrame, num_features: int) -> LinearModel:
        """Fit on the columns ``label`` and ``features``."""
        return self.from_sums(
            collect_class_sums(
                aggregate_class_sums(examples, "label"), num_features, label=2
            )
        )
