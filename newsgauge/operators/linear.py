"""L2-regularized logistic regression and squared-hinge SVM, trained with distributed L-BFGS.

MLlib has no squared hinge loss and fits one model at a time. Here every pass computes the
gradients of all unfinished fits, so cross-validation or a grid search over costs scans the data
about as often as a single fit does.

Most passes read only a subset of the examples. Fits begin on samples that grow fourfold, each
warm-started from the previous solution and curvature. While samples are small, this also acts as a
regularization path of increasing cost. Later, an SVM trains on its active set: the rows near or
inside the margin. Losses are non-negative, so a lower bound on a subset also holds for the full
dataset. Every result is verified on the full dataset.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.arrays import SparseFeatureBatch
from newsgauge.functions.verdicts import FAKE, REAL
from newsgauge.operators.lbfgs import Lbfgs, Preconditioner, QuadraticBounds
from newsgauge.operators.scoring import MAX_BROADCAST_COEFFICIENTS, LinearModel
from newsgauge.operators.training_set import PartitionAggregator, TrainingSet

# Upper bound on the relative suboptimality of a converged fit's objective.
TOLERANCE = 1e-5

# Minimum and maximum fraction of the Hessian diagonal used for preconditioning. The full diagonal
# overcorrects (Hsia, Chiang and Lin, 2018), especially with few nonzero-curvature rows per term.
_DIAGONAL_FRACTIONS = 0.04, 0.2

_SAMPLE_GROWTH_FACTOR = 4
_MIN_SAMPLE_ROWS = 20_000
_MAX_SAMPLE_PASSES = 12
# A sample is only worth solving to this suboptimality, scaled by its ratio of terms to rows.
_SAMPLE_SUBOPTIMALITY = 0.05

# An active set pays off once it is small and the margins are stable. It includes margins up to
# 1 + slack, and is verified on all rows whenever suboptimality has dropped by the given factor.
_MAX_ACTIVE_FRACTION = 0.4
_MAX_SCREENED_SUBOPTIMALITY = 0.1
_FIRST_SLACK = 0.25
_IMPROVEMENT_BETWEEN_CHECKS = 30

# Every task returns dense gradients, so an extra task needs this many nonzeros per gradient entry.
_WEIGHTS_PER_GRADIENT_ENTRY = 20
# If one fit's per-task gradients exceed this many entries, sum them on the executors first.
_MAX_FETCHED_ENTRIES = 160_000

# The loss and its first two derivatives, for signed margins (positive when classified correctly).
LossTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


class LossSums(NamedTuple):
    """Sums over a fit's examples. ``pull`` is the negated derivative; ``odds`` is exp(loss) - 1."""

    fake: float
    real: float
    loss: float
    pull: float
    curvature: float
    odds: float


class ConvergenceError(RuntimeError):
    """Raised when a fit stalls or reaches its iteration limit before converging.

    ``models`` holds the results of all fits in the call; the other fits run to completion first.
    """

    def __init__(self, message: str, models: Sequence[LinearModel] = ()):
        super().__init__(message)
        self.models = list(models)


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes |coef|^2 / 2 + cost * sum of ln(1 + exp(-z * margin)), with z = -1 or 1."""

    cost: float = 5.0
    max_iterations: int = 1000
    tolerance: float = TOLERANCE
    penalizes_intercept: ClassVar[bool] = False

    @staticmethod
    def loss(signed_margins: np.ndarray) -> LossTerms:
        """Return the logistic loss and its first two derivatives."""
        losses = np.logaddexp(0, -signed_margins)
        derivatives = np.expm1(-losses)
        return losses, derivatives, -derivatives * (1 + derivatives)

    def duality_gap(self, gradient: np.ndarray, sums: LossSums) -> float:
        """Return an upper bound on the gap between the objective and its minimum.

        The loss derivatives form a feasible dual point once those of the dominant label are scaled
        down to satisfy the constraint from the unpenalized intercept. Rescaling shifts the dual's
        coefficients by at most the intercept's gradient. It also adds a Kullback-Leibler
        divergence, which is bounded both by convexity and by the chi-squared divergence.
        """
        imbalance = abs(gradient[-1])
        shrinkage = (
            2 * imbalance / (self.cost * sums.pull + imbalance) if imbalance else 0.0
        )
        distance = np.sqrt((gradient[:-1] ** 2).sum()) + imbalance
        return distance**2 / 2 + self.cost * shrinkage * min(
            sums.loss, shrinkage * sums.odds
        )


@dataclass(frozen=True)
class LinearSvm:
    """Minimizes (|coef|^2 + intercept^2) / 2 + cost * sum of max(0, 1 - z * margin)^2."""

    cost: float = 1.0
    max_iterations: int = 2000
    tolerance: float = TOLERANCE
    penalizes_intercept: ClassVar[bool] = True

    @staticmethod
    def loss(signed_margins: np.ndarray) -> LossTerms:
        """Return the squared hinge loss and its first two derivatives."""
        hinge = np.maximum(0, 1 - signed_margins)
        return hinge**2, -2 * hinge, 2.0 * (hinge > 0)


@dataclass(frozen=True)
class FitSpec:
    """One model to train, with an optional held-out ``fold`` and an optional warm-start model."""

    trainer: LogisticRegression | LinearSvm
    held_out_fold: int | None = None
    start: LinearModel | None = None


def fit_linear(
    examples: DataFrame, num_features: int, fit_specs: Sequence[FitSpec]
) -> list[LinearModel]:
    """Train one model per spec on the columns ``label``, ``features`` and, if used, ``fold``.

    Feature vectors must have an L2 norm of at most 1, as TF-IDF vectors do. Every returned model is
    guaranteed to be within its tolerance of the minimum; otherwise ConvergenceError is raised.
    """
    return deque(
        iter_training_passes(examples, num_features, fit_specs), maxlen=1
    ).pop()


def iter_training_passes(
    examples: DataFrame, num_features: int, fit_specs: Sequence[FitSpec]
) -> Iterator[list[LinearModel]]:
    """Yield the best models so far after every full pass, until all fits have converged.

    Each model's details hold ``cost``, ``objective``, ``iterations``, ``passes`` (full scans),
    ``excess`` (a bound on the relative suboptimality) and ``converged`` (0 or 1). If a fit fails to
    converge, ConvergenceError is raised after the others have finished.
    """
    if len(fit_specs) * num_features > MAX_BROADCAST_COEFFICIENTS:
        raise ValueError(
            "too many coefficients to broadcast; train fewer models at a time"
        )
    uses_folds = any(spec.held_out_fold is not None for spec in fit_specs)
    fold = F.col("fold") if uses_folds else F.lit(0)
    with TrainingSet(
        examples.select("label", "features", fold.alias("fold"))
    ) as training_set:
        moments = _compute_feature_moments(training_set, num_features)
        unfinished = states = [_FitState(spec, moments) for spec in fit_specs]
        _warm_start_on_samples(
            training_set,
            [state for state in states if state.fit.start is None],
            moments,
        )
        while unfinished:
            _run_pass(training_set, unfinished, moments.weights)
            for state in unfinished:
                state.confirm()
            yield [state.model for state in states]
            unfinished = [state for state in unfinished if not state.has_ended]
            if unfinished and all(state.has_small_active_set for state in unfinished):
                _optimize_on_active_set(training_set, unfinished, moments)
    if failures := [state.failure for state in states if state.failure]:
        raise ConvergenceError("; ".join(failures), [state.model for state in states])


class _FeatureMoments(NamedTuple):
    """The row count, the count of nonzero weights, and the mean and variance of each term."""

    rows: int
    weights: int
    mean: np.ndarray
    variance: np.ndarray


def _run_pass(rows: TrainingSet, states: Sequence[_FitState], weights: float) -> None:
    """Advance each fit by one pass over ``rows``, which hold about ``weights`` nonzero weights."""
    num_tasks = 2 + int(weights) // (_WEIGHTS_PER_GRADIENT_ENTRY * len(states[0].trial))
    aggregator = _make_loss_aggregator([state.fit for state in states])
    points = [state.trial for state in states]
    totals = rows.total_of_tasks(
        aggregator, points, num_tasks, _MAX_FETCHED_ENTRIES // len(points[0])
    )
    for state, sums in zip(states, totals):
        state.advance(sums)


def _warm_start_on_samples(
    training_set: TrainingSet, states: list[_FitState], moments: _FeatureMoments
) -> None:
    """Train on growing samples, solving each to its statistical accuracy (Mokhtari et al., 2016)."""
    with ExitStack() as caches:
        samples, sample, fraction = [], training_set, 1 / _SAMPLE_GROWTH_FACTOR
        while states and fraction * moments.rows >= _MIN_SAMPLE_ROWS:
            sample = caches.enter_context(sample.subset(_is_sampled, fraction))
            samples.append((sample, fraction))
            fraction /= _SAMPLE_GROWTH_FACTOR
        for sample, fraction in reversed(samples):
            rows_per_term = fraction * moments.rows / (len(moments.mean) + 1)
            tolerances = dict.fromkeys(states, _SAMPLE_SUBOPTIMALITY / rows_per_term)
            # Upweight the sample toward the full dataset size, but not so far that it is overfitted.
            sample_weight = np.clip(rows_per_term, 1, 1 / fraction)
            _optimize_on_subset(
                sample,
                tolerances,
                fraction * moments.weights,
                _MAX_SAMPLE_PASSES,
                sample_weight,
            )


def _optimize_on_active_set(
    training_set: TrainingSet, states: list[_FitState], moments: _FeatureMoments
) -> None:
    """Continue training without the rows that are well outside every unfinished SVM's margin."""
    limits = [state.screen() for state in states]
    tolerances = {state: state.excess / _IMPROVEMENT_BETWEEN_CHECKS for state in states}
    with training_set.subset(_is_near_margin, limits) as active_set:
        _optimize_on_subset(
            active_set, tolerances, _MAX_ACTIVE_FRACTION * moments.weights
        )


def _optimize_on_subset(
    rows: TrainingSet,
    tolerances: dict[_FitState, float],
    weights: float,
    max_passes: float = np.inf,
    sample_weight: float = 1.0,
) -> None:
    """Optimize each fit to its tolerance on a subset, weighting every row by ``sample_weight``."""
    for state in tolerances:
        state.turn_to_part(sample_weight)
    passes = 0
    while passes < max_passes and (
        pending := [s for s in tolerances if s.is_short_of(tolerances[s])]
    ):
        _run_pass(rows, pending, weights)
        passes += 1
    for state in tolerances:
        state.turn_to_all()


def _is_sampled(examples: pa.RecordBatch, share: float) -> np.ndarray:
    """Sample rows by a hash of their terms, so a lost partition is recomputed identically."""
    features = SparseFeatureBatch(examples["features"])
    prefix_sums = np.append(0, np.cumsum((features.term_ids + 1) ** 2))[
        np.append(0, np.cumsum(features.sizes))
    ]
    return (
        np.diff(prefix_sums).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        < share * 2.0**64
    )


def _is_near_margin(
    examples: pa.RecordBatch, limits: list[tuple[np.ndarray, float]]
) -> np.ndarray:
    features = SparseFeatureBatch(examples["features"])
    signs = 2.0 * np.asarray(examples["label"]) - 1
    masks = [
        signs * (features.sum_per_document(point) + point[-1]) < limit
        for point, limit in limits
    ]
    return np.any(masks, axis=0)


def _compute_feature_moments(
    training_set: TrainingSet, num_features: int
) -> _FeatureMoments:
    def compute_power_sums(examples: pa.RecordBatch, _: None) -> np.ndarray:
        features = SparseFeatureBatch(examples["features"])
        row_indices = np.repeat(np.arange(len(examples)), features.sizes)
        if (np.bincount(row_indices, features.weights**2) > 1 + 1e-9).any():
            raise ValueError("rows of features must be scaled to length 1 at most")
        sums = (
            np.bincount(features.term_ids, features.weights**power, num_features)
            for power in range(3)
        )
        return np.array(
            [np.append(per_term, len(examples)) for per_term in sums], dtype=float
        )

    totals = training_set.total(
        compute_power_sums, None, max_fetched=_MAX_FETCHED_ENTRIES // (num_features + 1)
    )
    if not totals.size:
        raise ValueError("training needs examples of both labels")
    mean, mean_square = totals[1:, :-1] / totals[1:, -1:]
    variance = np.maximum(mean_square - mean**2, 0)
    return _FeatureMoments(
        int(totals[0, -1]), int(totals[0, :-1].sum()), mean, variance
    )


def _make_loss_aggregator(fit_specs: Sequence[FitSpec]) -> PartitionAggregator:
    """Build an aggregator that returns each fit's ``LossSums`` followed by its loss gradient.

    A task accumulates all its batches into one array, since gradients can be larger than a batch.
    """
    objectives = [(spec.trainer.loss, spec.held_out_fold) for spec in fit_specs]
    num_stats = len(LossSums._fields)
    # Fits that share a trainer have nonzero loss derivatives on nearly the same rows.
    group_sizes = (
        len(list(group)) for _, group in groupby(spec.trainer for spec in fit_specs)
    )
    group_ranges = list(pairwise(accumulate(group_sizes, initial=0)))

    def add_batch(
        examples: pa.RecordBatch, points: Sequence[np.ndarray], sums: np.ndarray
    ) -> None:
        features = SparseFeatureBatch(examples["features"])
        labels = np.asarray(examples["label"])
        folds = np.asarray(examples["fold"])
        if not np.isin(labels, (FAKE, REAL)).all():
            raise ValueError("every label must be 0 or 1")
        signs = 2.0 * labels - 1
        margin_gradients = np.empty((len(points), len(examples)))
        for index, ((loss_fn, held_out_fold), point) in enumerate(
            zip(objectives, points)
        ):
            train_mask = (
                np.full(len(folds), True)
                if held_out_fold is None
                else folds != held_out_fold
            )
            losses, derivatives, curvatures = loss_fn(
                signs * (features.sum_per_document(point) + point[-1])
            )
            margin_gradients[index] = signs * derivatives * train_mask
            label_counts = np.bincount(labels[train_mask], minlength=2)
            with np.errstate(over="ignore"):
                per_example = losses, -derivatives, curvatures, np.expm1(losses)
                sums[index, :num_stats] += [
                    *label_counts,
                    *(values[train_mask].sum() for values in per_example),
                ]
        for start, end in group_ranges:
            features.add_per_term(
                margin_gradients[start:end], sums[start:end, num_stats:-1]
            )
        sums[:, -1] += margin_gradients.sum(axis=1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch], points: Sequence[np.ndarray]
    ) -> np.ndarray:
        sums = np.zeros((len(points), num_stats + len(points[0])))
        for examples in batches:
            add_batch(examples, points, sums)
        return sums

    return aggregate_partition


class _FitState:
    """Optimizer state for one fit. A point holds the coefficients followed by the intercept.

    ``model`` is the best point verified by a full pass.
    """

    def __init__(self, fit_spec: FitSpec, moments: _FeatureMoments):
        self.fit, self._moments = fit_spec, moments
        self.model = initial_model = fit_spec.start or LinearModel(
            np.zeros(len(moments.mean)), 0.0
        )
        self._lbfgs = Lbfgs(
            np.append(initial_model.coef, initial_model.intercept),
            fit_spec.trainer.tolerance,
        )
        self._bounds = QuadraticBounds()
        self._lower_bound = 0.0
        self._sums: LossSums | None = None
        self._slack = _FIRST_SLACK
        self._copies = 1.0
        self._passes = 0
        # The first pass only evaluates the initial point, so it does not count as an iteration.
        self._iterations = int(initial_model.details.get("iterations", 0)) - 1

    @property
    def trial(self) -> np.ndarray:
        return self._lbfgs.trial

    @property
    def excess(self) -> float:
        return self._lbfgs.excess

    @property
    def has_ended(self) -> bool:
        return (
            self._lbfgs.converged or self._lbfgs.stalled or self._iterations_left <= 0
        )

    @property
    def failure(self) -> str | None:
        if self.model.details["converged"]:
            return None
        reason = "stalled" if self._lbfgs.stalled else "reached its iteration limit"
        return f"{self.fit.trainer} {reason} with a proven excess of {self.excess:.2g}"

    @property
    def has_small_active_set(self) -> bool:
        if (
            not isinstance(self.fit.trainer, LinearSvm)
            or self.excess > _MAX_SCREENED_SUBOPTIMALITY
        ):
            return False
        is_far_from_optimum = (
            self.excess > _IMPROVEMENT_BETWEEN_CHECKS * self.fit.trainer.tolerance
        )
        num_rows = self._sums.fake + self._sums.real
        return (
            is_far_from_optimum and self._curved_rows <= _MAX_ACTIVE_FRACTION * num_rows
        )

    def is_short_of(self, subset_tolerance: float) -> bool:
        """Return whether to continue on the subset. The last iteration is reserved for a full pass."""
        is_missing_class = self._sums is not None and not (
            self._sums.fake and self._sums.real
        )
        must_stop = self.has_ended or is_missing_class or self._iterations_left <= 1
        is_final_round = (
            subset_tolerance <= _IMPROVEMENT_BETWEEN_CHECKS * self.fit.trainer.tolerance
        )
        return not must_stop and (is_final_round or self.excess > subset_tolerance)

    def screen(self) -> tuple[np.ndarray, float]:
        """Return the point and margin threshold for an active set. Filtering costs a full pass."""
        self._passes += 1
        return self._lbfgs.point, 1 + self._slack

    def turn_to_part(self, sample_weight: float) -> None:
        self._lower_bound, self._copies = self._lbfgs.lower_bound, sample_weight
        self._bounds, self._sums = QuadraticBounds(), None
        self._lbfgs.change_function()

    def turn_to_all(self) -> None:
        """Switch back to the full dataset. A subset's bounds still hold unless it was upweighted."""
        if self._copies == 1:
            self._lower_bound = max(self._lower_bound, self._lbfgs.lower_bound)
        else:
            self._bounds, self._copies = QuadraticBounds(), 1.0
        self._lbfgs.change_function(self._lower_bound)

    def advance(self, totals: np.ndarray) -> None:
        trainer = self.fit.trainer
        num_stats = len(LossSums._fields)
        totals = self._copies * totals
        self._sums = sums = LossSums(*totals[:num_stats])
        penalized = self.trial.copy()
        penalized[-1] *= trainer.penalizes_intercept
        objective = (penalized**2).sum() / 2 + trainer.cost * sums.loss
        gradient = penalized + trainer.cost * totals[num_stats:]
        if trainer.penalizes_intercept:
            lower_bound = self._bounds.add(self.trial, objective, gradient)
        else:
            lower_bound = objective - trainer.duality_gap(gradient, sums)
        if sums.fake and sums.real:
            self._lbfgs.advance(
                objective, gradient, self._preconditioner(), lower_bound
            )
        self._iterations += 1

    def confirm(self) -> None:
        """Record a full pass. If an active set made the objective worse, widen the next one."""
        if not (self._sums.fake and self._sums.real):
            raise ValueError("training needs examples of both labels")
        lbfgs, best_model = self._lbfgs, self.model
        if (
            self._passes
            and lbfgs.value > best_model.details["objective"]
            and not lbfgs.is_proven
        ):
            self._slack *= 2
        else:
            convergence = {
                "objective": lbfgs.value,
                "excess": lbfgs.excess,
                "converged": lbfgs.is_proven,
            }
            best_model = LinearModel(
                lbfgs.point[:-1], float(lbfgs.point[-1]), convergence
            )
        self._passes += 1
        counters = {"iterations": self._iterations, "passes": self._passes}
        details = {"cost": self.fit.trainer.cost, **best_model.details, **counters}
        details = {name: float(value) for name, value in details.items()}
        self.model = LinearModel(best_model.coef, best_model.intercept, details)

    @property
    def _iterations_left(self) -> int:
        return self.fit.trainer.max_iterations - self._iterations

    @property
    def _curved_rows(self) -> float:
        """Number of rows with nonzero curvature: those inside an SVM's margin, or all for logistic."""
        if isinstance(self.fit.trainer, LinearSvm):
            return self._sums.curvature / 2
        return self._sums.fake + self._sums.real

    def _preconditioner(self) -> Preconditioner:
        """Build a preconditioner that centres and scales features without changing the objective.

        Feature weights are non-negative, so raw features are all correlated with the intercept.
        Removing that correlation saves about 75% of the passes.
        """
        (min_fraction, max_fraction), (*_, mean, variance) = (
            _DIAGONAL_FRACTIONS,
            self._moments,
        )
        fraction = np.clip(
            max_fraction * self._curved_rows / len(self.trial),
            min_fraction,
            max_fraction,
        )
        curvature = fraction * self.fit.trainer.cost * self._sums.curvature

        def precondition(vector: np.ndarray) -> np.ndarray:
            coef = (vector[:-1] - mean * vector[-1]) / (1 + curvature * variance)
            return np.append(coef, vector[-1] / (1 + curvature) - (mean * coef).sum())

        return precondition
