"""Fitting and cross-validating sets of named models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import run_concurrently
from newsgauge.operators.linear import (
    FitSpec,
    LinearSvm,
    LogisticRegression,
    fit_linear,
)
from newsgauge.operators.naive_bayes import (
    NaiveBayes,
    aggregate_class_sums,
    collect_class_sums,
)
from newsgauge.operators.sampling import NUM_FOLDS
from newsgauge.operators.scoring import (
    LOGISTIC,
    NAIVE_BAYES,
    SVM,
    LinearModel,
    compute_margins,
    explode_margins,
)

Trainer = LogisticRegression | NaiveBayes | LinearSvm

DEFAULT_TRAINERS: Mapping[str, Trainer] = {
    LOGISTIC: LogisticRegression(),
    NAIVE_BAYES: NaiveBayes(),
    SVM: LinearSvm(),
}

# Models keyed by (name, held-out fold); a fold of None means the model was fitted on all examples.
_FittedModels = dict[tuple[str, int | None], LinearModel]


class CrossValidationResult(NamedTuple):
    """Out-of-fold ``scores`` per example and model, and the ``models`` refitted on all examples."""

    scores: DataFrame
    models: dict[str, LinearModel]


def fit_model(
    examples_df: DataFrame, num_features: int, trainer: Trainer
) -> LinearModel:
    """Fit one model on the ``label`` and ``features`` columns."""
    return fit_models(examples_df, num_features, {"model": trainer})["model"]


def fit_models(
    examples_df: DataFrame,
    num_features: int,
    trainers: Mapping[str, Trainer] = DEFAULT_TRAINERS,
) -> dict[str, LinearModel]:
    """Fit every named model on all examples."""
    models = _fit_all(
        examples_df.withColumn("fold", F.lit(0)), num_features, trainers, folds=0
    )
    return {name: models[name, None] for name in trainers}


def cross_validate(
    examples_df: DataFrame,
    num_features: int,
    trainers: Mapping[str, Trainer] = DEFAULT_TRAINERS,
    folds: int = NUM_FOLDS,
) -> CrossValidationResult:
    """Score each example with the models that were fitted with its ``fold`` held out."""
    models = _fit_all(examples_df, num_features, trainers, folds)
    fold_models = [models[name, fold] for fold in range(folds) for name in trainers]
    held_out_margins = F.slice(
        compute_margins(F.col("features"), fold_models),
        F.col("fold") * len(trainers) + 1,
        len(trainers),
    )
    scores_df = explode_margins(
        examples_df.withColumn("margins", held_out_margins).drop("features"), trainers
    )
    return CrossValidationResult(
        scores_df, {name: models[name, None] for name in trainers}
    )


def _fit_all(
    examples_df: DataFrame,
    num_features: int,
    trainers: Mapping[str, Trainer],
    folds: int,
) -> _FittedModels:
    nb_trainers = {
        name: trainer
        for name, trainer in trainers.items()
        if isinstance(trainer, NaiveBayes)
    }
    iterative_trainers = {
        name: trainer for name, trainer in trainers.items() if name not in nb_trainers
    }
    nb_models, iterative_models = run_concurrently(
        examples_df.sparkSession,
        lambda: (
            _fit_naive_bayes_models(examples_df, num_features, nb_trainers, folds)
            if nb_trainers
            else {}
        ),
        lambda: (
            _fit_iterative_models(examples_df, num_features, iterative_trainers, folds)
            if iterative_trainers
            else {}
        ),
    )
    return nb_models | iterative_models


def _fit_naive_bayes_models(
    examples_df: DataFrame,
    num_features: int,
    trainers: Mapping[str, NaiveBayes],
    folds: int,
) -> _FittedModels:
    class_sums = aggregate_class_sums(examples_df, "fold", "label")
    fold_sums = collect_class_sums(
        class_sums, num_features, fold=max(folds, 1), label=2
    )
    training_sums = {None: fold_sums} | {
        fold: np.delete(fold_sums, fold, axis=0) for fold in range(folds)
    }
    return {
        (name, fold): trainer.from_sums(sums.sum(axis=0))
        for name, trainer in trainers.items()
        for fold, sums in training_sums.items()
    }


def _fit_iterative_models(
    examples_df: DataFrame,
    num_features: int,
    trainers: Mapping[str, Trainer],
    folds: int,
) -> _FittedModels:
    fit_specs = {
        (name, fold): FitSpec(trainer, fold)
        for name, trainer in trainers.items()
        for fold in (None, *range(folds))
    }
    return dict(
        zip(fit_specs, fit_linear(examples_df, num_features, list(fit_specs.values())))
    )
