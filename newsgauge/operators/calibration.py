"""Platt scaling: calibrate margins into probabilities with a fitted sigmoid (Platt, 1999)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsgauge.functions.verdicts import FAKE, REAL, probability
from newsgauge.operators.linear import ConvergenceError

_MAX_PASSES = 100
# A fit has converged when the next Newton step would change all log odds by less than this.
_LOG_ODDS_TOLERANCE = 1e-4


def fit_calibration(scores_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Fit each model's ``slope`` and ``shift`` from a materialized table of labels and margins.

    Minimizes the cross-entropy against smoothed targets, which keeps the parameters finite even if
    the classes are perfectly separable. Each pass takes one Newton step for all models. The slope
    is 0 if all margins are equal. Both labels must be present for every model.
    """
    label = F.col("label")
    stats_df = (
        scores_df.filter(F.col("model").isin(*models))
        .groupBy("model")
        .agg(
            F.count_if(label == FAKE).alias("fake"),
            F.count_if(label == REAL).alias("real"),
            F.min("margin").alias("lowest"),
            F.max("margin").alias("highest"),
        )
        .filter("fake > 0 AND real > 0")
    )
    fits = {row.model: _SigmoidFit(row) for row in stats_df.collect()}
    if len(fits) < len(models):
        raise ValueError("calibration needs examples of both labels")

    n_passes = 0
    while unconverged := {
        model: fit for model, fit in fits.items() if not fit.is_settled
    }:
        if (n_passes := n_passes + 1) > _MAX_PASSES:
            raise ConvergenceError(
                f"the calibration of {', '.join(unconverged)} did not settle"
            )
        for terms in _aggregate_newton_terms(scores_df, unconverged).collect():
            unconverged[terms.model].advance(terms)
    rows = [{"model": model, **fits[model].parameters()} for model in models]
    return scores_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def with_probabilities(scores_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Join each model's ``slope`` and ``shift``, and add the ``probability`` of label 1."""
    log_odds = F.col("slope") * F.col("margin") + F.col("shift")
    return scores_df.join(calibration_df, "model").withColumn(
        "probability", probability(log_odds)
    )


class _SigmoidFit:
    """Newton's method with step halving, on margins rescaled to [-1, 1]."""

    def __init__(self, stats: Row):
        self.targets = 1 / (stats.fake + 2), (stats.real + 1) / (stats.real + 2)
        self.centre = (stats.highest + stats.lowest) / 2
        self.radius = (stats.highest - stats.lowest) / 2
        mean_target = np.average(self.targets, weights=[stats.fake, stats.real])
        self.trial = self._point = np.array(
            [0.0, math.log(mean_target / (1 - mean_target))]
        )
        self.is_settled = self.radius == 0
        self._loss = math.inf

    def advance(self, terms: Row) -> None:
        if terms.loss > self._loss * (1 + 1e-12):
            self.trial = (self.trial + self._point) / 2
            return
        self._point, self._loss = self.trial, terms.loss
        step = np.linalg.solve(np.reshape(terms.hessian, (2, 2)), terms.gradient)
        self.trial = self._point - step
        self.is_settled = np.abs(step).sum() < _LOG_ODDS_TOLERANCE

    def parameters(self) -> dict[str, float]:
        slope = self.trial[0] / self.radius if self.radius else 0.0
        return {"slope": slope, "shift": self.trial[1] - slope * self.centre}


def _aggregate_newton_terms(
    scores_df: DataFrame, fits: Mapping[str, _SigmoidFit]
) -> DataFrame:
    params = [
        [fit.centre, fit.radius, *fit.trial.tolist(), *fit.targets]
        for fit in fits.values()
    ]
    model_params = F.map_from_arrays(F.lit(list(fits)), F.lit(params))[F.col("model")]
    centre, radius, slope, shift, fake_target, real_target = (
        F.col("own")[i] for i in range(6)
    )
    x, log_odds, target, prob = map(F.col, ("x", "log_odds", "target", "chance"))
    loss = (
        F.greatest(log_odds, F.lit(0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - target * log_odds
    )

    def weighted_sums(weight: Column, *factors: Column | int) -> Column:
        return F.array(*(F.sum(weight * factor) for factor in factors))

    return (
        scores_df.filter(F.col("model").isin(*fits))
        .withColumn("own", model_params)
        .withColumn("x", (F.col("margin") - centre) / radius)
        .withColumn("log_odds", slope * x + shift)
        .withColumn("chance", probability(log_odds))
        .withColumn(
            "target", F.when(F.col("label") == REAL, real_target).otherwise(fake_target)
        )
        .groupBy("model")
        .agg(
            F.sum(loss).alias("loss"),
            weighted_sums(prob - target, x, 1).alias("gradient"),
            weighted_sums(prob * (1 - prob), x * x, x, x, 1).alias("hessian"),
        )
    )
