"""A linear-chain conditional random field with two states (Lafferty et al., 2001).

Sequences are concatenated into one batch, and ``starts`` marks the first item of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from newsgauge.operators.lbfgs import Lbfgs


class Marginals(NamedTuple):
    """Per-item probability of state 1, expected transition counts, and the sum of ln Z."""

    states: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """CRF that scores ``features @ weights`` per item in state 1, plus the transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        max_steps: int = 200,
    ) -> ChainCrf:
        """Maximize the likelihood of the given states, under a standard normal prior."""
        if not len(states):
            return cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        non_starts = np.flatnonzero(~starts)
        pair_counts = np.bincount(
            2 * states[non_starts - 1] + states[non_starts], minlength=4
        )
        observed = np.concatenate(
            [np.einsum("ij,i", features, states.astype(float)), pair_counts]
        )
        hessian = np.eye(len(observed)) * (
            1 + np.append(np.zeros(features.shape[1]), pair_counts) / 20
        )
        hessian[:-4, :-4] += features.T @ features / 20
        inverse_hessian = np.linalg.inv(hessian)

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        optimizer = Lbfgs(np.zeros(len(observed)), tolerance=1e-3)
        for _ in range(max_steps):
            params = optimizer.trial
            marginals = build_model(params).marginals(features, starts)
            expected = np.append(
                np.einsum("ij,i", features, marginals.states), marginals.transitions
            )
            loss = marginals.log_partition - params @ observed + params @ params / 2
            optimizer.advance(loss, expected - observed + params, inverse_hessian.dot)
            if optimizer.converged or optimizer.stalled:
                break
        return build_model(optimizer.point)

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> Marginals:
        """Compute the marginals with the forward-backward algorithm."""
        scores = np.einsum("ij,j", features, self.weights)
        log_norms = np.logaddexp(0, scores)
        emissions = np.exp(np.column_stack([-log_norms, scores - log_norms]))
        potentials = np.exp(self.transitions - self.transitions.max())

        forward = _forward_filter(emissions, potentials, starts)
        backward = _forward_filter(
            emissions[::-1], potentials.T, np.roll(starts, -1)[::-1]
        )[::-1]

        non_starts = np.flatnonzero(~starts)
        pair_probs = (
            forward[non_starts - 1, :, None]
            * potentials
            * backward[non_starts, None, :]
        )
        pair_probs /= np.einsum("nij->n", pair_probs)[:, None, None]
        state_probs = backward[:, 1].copy()
        state_probs[non_starts] = pair_probs[:, 0, 1] + pair_probs[:, 1, 1]

        step_norms = np.einsum(
            "ni,ij,nj->n", forward[non_starts - 1], potentials, emissions[non_starts]
        )
        log_partition = (
            log_norms.sum()
            + np.log(step_norms).sum()
            + len(non_starts) * self.transitions.max()
        )
        return Marginals(state_probs, pair_probs.sum(axis=0), float(log_partition))


def _forward_filter(
    emissions: np.ndarray, potentials: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each item's state distribution, given its sequence up to and including that item.

    This is a prefix product of 2 x 2 matrices, computed by recursive doubling, so a sequence of a
    million items takes twenty vectorized steps.
    """
    index = np.arange(len(starts))
    positions = index - np.maximum.accumulate(np.where(starts, index, 0))
    products = np.where(starts[:, None, None], 1, potentials) * emissions[:, None, :]
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        combined = products[active - stride] @ products[active]
        products[active] = combined / np.einsum("nij->n", combined)[:, None, None]
        stride *= 2
    return products[:, 0] / products[:, 0].sum(axis=1, keepdims=True)
