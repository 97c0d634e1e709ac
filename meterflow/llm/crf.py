"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

The score of a label sequence is the sum of its positive tokens' weights, plus ``coupling`` for each
adjacent positive pair. With two labels, a full transition matrix would add nothing more.
Forward-backward messages are stored as odds, so they can't underflow at any sequence length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterflow.llm.optimise import minimise

_MAX_WEIGHT = 30.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences delimited by ``offsets``.

    Features are sparse: token ``tokens[i]`` has feature ``features[i]``.
    """

    offsets: np.ndarray
    tokens: np.ndarray
    features: np.ndarray

    def linked(self) -> np.ndarray:
        """Return a mask of tokens that continue a sequence, with a trailing False appended."""
        has_previous = np.ones(self.offsets[-1] + 1, bool)
        has_previous[self.offsets] = False
        return has_previous


@dataclass(frozen=True)
class LinearChainCRF:
    """The parameters of a fitted CRF."""

    bias: float
    coupling: float
    weights: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal probability of a positive label."""
        return self.forward_backward(batch)[0]

    def forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, float, float]:
        """Return the marginals, expected adjacent positive pair count and log partition function."""
        emissions = np.bincount(
            batch.tokens, self.weights[batch.features], batch.offsets[-1]
        )
        odds = np.exp(np.clip(emissions + self.bias, -_MAX_WEIGHT, _MAX_WEIGHT))
        coupling = np.exp(np.clip(self.coupling, -_MAX_WEIGHT, _MAX_WEIGHT))
        transitions = np.where(batch.linked(), coupling, 1.0)
        ones = np.ones_like(odds)
        forward = _solve_recurrence(odds, odds * transitions[:-1], ones)
        backward = _solve_recurrence(odds[::-1], (odds * transitions[1:])[::-1], ones)[
            ::-1
        ]
        message_product = forward * backward
        marginals = message_product / (message_product + odds)
        prev_odds = coupling * forward[:-1] * batch.linked()[1:-1]
        return (
            marginals,
            (marginals[1:] * prev_odds / (1 + prev_odds)).sum(),
            np.log1p(forward).sum(),
        )


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_features: int,
    l2: float = 0.1,
    max_iter: int = 30,
) -> LinearChainCRF:
    """Fit a CRF to boolean labels by maximising the L2-regularised conditional log-likelihood."""
    observed, n_tokens = np.zeros(n_features + 2), 0
    for batch, labels in examples:
        n_pairs = (labels[1:] & labels[:-1] & batch.linked()[1:-1]).sum()
        observed += _sufficient_statistics(batch, labels, n_pairs, n_features)
        n_tokens += len(labels)
    initial_params = np.r_[
        np.log((observed[0] + 0.01) / (n_tokens + 100)), np.zeros(n_features + 1)
    ]
    # Precondition the weights so that rare and common features converge at a similar rate.
    scale = 1 / np.sqrt(observed + 1)

    def build_model(point: np.ndarray) -> LinearChainCRF:
        params = initial_params + scale * point
        return LinearChainCRF(params[0], params[1], params[2:])

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        model, delta = build_model(point), scale * point
        loss = l2 / 2 * (delta @ delta) - (initial_params + delta) @ observed
        gradient = l2 * delta - observed
        for batch, _ in examples:
            marginals, n_pairs, log_partition = model.forward_backward(batch)
            loss += log_partition
            gradient += _sufficient_statistics(batch, marginals, n_pairs, n_features)
        return loss, scale * gradient

    return build_model(minimise(objective, np.zeros_like(initial_params), max_iter))


def _sufficient_statistics(
    batch: SequenceBatch, labels: np.ndarray, n_pairs: float, n_features: int
) -> np.ndarray:
    feature_counts = np.bincount(batch.features, labels[batch.tokens], n_features)
    return np.r_[labels.sum(), n_pairs, feature_counts]


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = (a[i] + b[i] * x[i-1]) / (1 + c[i] * x[i-1])`` with an initial state of 0.

    Two consecutive steps compose into one of the same form, so the problem is halved recursively
    until a single step remains.
    """
    if len(a) < 2:
        return a
    even_length = len(a) - len(a) % 2
    (a1, b1, c1), (a2, b2, c2) = (
        [coeffs[offset:even_length:2] for coeffs in (a, b, c)] for offset in (0, 1)
    )
    norm = 1 / (1 + c2 * a1)
    values = np.empty_like(a)
    values[1::2] = _solve_recurrence(
        (a2 + b2 * a1) * norm, (a2 * c1 + b2 * b1) * norm, (c1 + c2 * b1) * norm
    )
    previous = values[1:-1:2]
    values[0], values[2::2] = a[0], (a[2::2] + b[2::2] * previous) / (
        1 + c[2::2] * previous
    )
    return values
