"""Linear model scoring. Every classifier in this package is represented as a linear model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.arrays import SparseFeatureBatch, map_slices
from newsgauge.functions.verdicts import predicted_label, probability
from newsgauge.operators.tfidf import Vectorizer

# The names under which the three standard models are saved.
LOGISTIC = "Logistic Regression"
NAIVE_BAYES = "Naive Bayes"
SVM = "Linear SVM"
MODEL_NAMES = (LOGISTIC, NAIVE_BAYES, SVM)
MARGIN_COLUMNS = {NAIVE_BAYES: "nb_margin", LOGISTIC: "lr_margin", SVM: "svm_margin"}

# Maximum number of coefficients, across all models, sent to the executors at once (256 MB).
MAX_BROADCAST_COEFFICIENTS = 32_000_000


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Coefficients indexed by term id, an intercept, and training metadata such as the cost."""

    coef: np.ndarray
    intercept: float
    details: Mapping[str, float] = field(default_factory=dict)


def build_coefficient_table(
    model: LinearModel, vectorizer: Vectorizer, *detail_names: str
) -> DataFrame:
    """Return one row per term with its ``coef``, the ``intercept`` and the requested details."""
    return vectorizer.vocabulary(coef=model.coef).select(
        "term",
        "coef",
        F.lit(model.intercept).alias("intercept"),
        *(F.lit(model.details[name]).alias(name) for name in detail_names),
    )


def compute_margins(features: Column, models: Iterable[LinearModel]) -> Column:
    """Return an array of margins, one per model. Documents with no known terms get the intercepts."""
    parameters = [(model.coef, model.intercept) for model in models]
    if sum(len(coef) for coef, _ in parameters) > MAX_BROADCAST_COEFFICIENTS:
        raise ValueError(
            "too many coefficients to broadcast; score fewer models at a time"
        )

    def score_batch(batch: pa.Array) -> pa.Array:
        sparse_batch = SparseFeatureBatch(batch)
        margins = np.array(
            [
                sparse_batch.sum_per_document(coef) + intercept
                for coef, intercept in parameters
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(margins), margins.T.ravel()
        )

    @F.arrow_udf("array<double>")
    def linear_margins(batch: pa.Array) -> pa.Array:
        return map_slices(score_batch, batch)

    return linear_margins(features)


def compute_contributions(features: Column, model: LinearModel) -> Column:
    """Return weight * coef for each term in a document. Their sum plus the intercept is the margin."""
    coef = model.coef

    @F.arrow_udf("array<double>")
    def term_contributions(batch: pa.Array) -> pa.Array:
        sparse_batch = SparseFeatureBatch(batch)
        offsets = np.append(0, np.cumsum(sparse_batch.sizes))
        return pa.ListArray.from_arrays(
            offsets, sparse_batch.weights * coef[sparse_batch.term_ids]
        )

    return term_contributions(features)


def score(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace ``features`` with the model's ``margin`` and ``predicted`` label."""
    scored_df = examples_df.withColumn(
        "margin", compute_margins(F.col("features"), [model])[0]
    )
    return scored_df.withColumn("predicted", predicted_label(F.col("margin"))).drop(
        "features"
    )


def explode_margins(df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Explode ``margins`` into one row per ``model``, with ``margin`` and ``predicted``."""
    named_margins = F.arrays_zip(F.lit(list(model_names)), "margins")
    exploded_df = df.select("*", F.inline(named_margins).alias("model", "margin")).drop(
        "margins"
    )
    return exploded_df.withColumn("predicted", predicted_label(F.col("margin")))


def score_models(
    examples_df: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per example and ``model``, with ``margin``, ``predicted`` and ``score``.

    ``score`` is used for ranking: the probability of class 1 for naive Bayes, otherwise the margin.
    """
    scored_df = examples_df.withColumn(
        "margins", compute_margins(F.col("features"), models.values())
    )
    margin = F.col("margin")
    ranking_score = F.when(
        F.col("model") == NAIVE_BAYES, probability(margin)
    ).otherwise(margin)
    return explode_margins(scored_df.drop("features"), models).withColumn(
        "score", ranking_score
    )
