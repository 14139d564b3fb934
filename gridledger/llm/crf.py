"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are concatenated, with ``is_start`` marking the first position of each. The result is
split into short segments that are processed as one vectorised batch, so one very long sequence
costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from gridledger.llm.arrays import RaggedArray

SEGMENT_LENGTH = 64

# A segment is recomputed while the relative change in its incoming message exceeds this tolerance.
TOLERANCE = 1e-9


def _forward_messages(
    potentials: np.ndarray, exp_trans: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the label distribution at each position, given only the preceding positions.

    Each segment starts from a uniform message and is recomputed with the previous segment's
    outgoing message until convergence. The effect of the initial message decays quickly, so this
    usually takes two passes.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % SEGMENT_LENGTH
    potentials = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    potentials = (
        potentials.reshape(-1, SEGMENT_LENGTH, num_labels).transpose(1, 2, 0).copy()
    )
    is_start = np.pad(is_start, (0, padding)).reshape(-1, SEGMENT_LENGTH).T.copy()
    num_segments = is_start.shape[1]

    messages = np.empty((num_segments, SEGMENT_LENGTH, num_labels))
    incoming = np.full((num_labels, num_segments + 1), 1 / num_labels)
    stale = np.arange(num_segments)
    while len(stale):
        weights = potentials.take(stale, axis=2)
        reset_mask = is_start.take(stale, axis=1)
        message = incoming.take(stale, axis=1)
        step_messages = np.empty_like(weights)
        for step in range(SEGMENT_LENGTH):
            step_messages[step] = np.where(reset_mask[step], 1 / num_labels, message)
            message = exp_trans.T @ (step_messages[step] * weights[step])
            message /= message.sum(axis=0)
        messages[stale] = step_messages.transpose(2, 0, 1)
        changed = (np.abs(message / incoming[:, stale + 1] - 1) > TOLERANCE).any(axis=0)
        incoming[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < num_segments)] + 1
    return messages.reshape(-1, num_labels)[:num_positions]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with per-label feature weights and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: RaggedArray) -> np.ndarray:
        """Compute the unary label potentials at each position, scaled so the largest is 1."""
        label_scores = [
            features.sum(weights.take(features.values)) for weights in self.weights.T
        ]
        scores = np.array(label_scores, float)
        return np.exp(scores - scores.max(axis=0)).T

    def _both_ways(
        self, potentials: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        exp_trans = np.exp(self.transitions)
        backward = _forward_messages(
            potentials[::-1], exp_trans.T, np.roll(is_start, -1)[::-1]
        )[::-1]
        return _forward_messages(potentials, exp_trans, is_start), backward

    def marginals(self, potentials: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute the marginal label probabilities at each position using forward-backward."""
        forward, backward = self._both_ways(potentials, is_start)
        return _normalise_rows(forward * potentials * backward)

    def gradient(
        self, features: RaggedArray, is_start: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the log-likelihood gradients for the feature and transition weights.

        Each gradient is the observed counts minus the expected counts.
        """
        potentials = self.potentials(features)
        exp_trans = np.exp(self.transitions)
        forward, backward = self._both_ways(potentials, is_start)
        observed = np.eye(len(exp_trans))[labels]
        errors = observed - _normalise_rows(forward * potentials * backward)
        weight_grads = [
            np.bincount(features.values, error[features.owners], len(self.weights))
            for error in errors.T
        ]
        pos = np.flatnonzero(~is_start)
        alpha = (forward * potentials)[pos - 1]
        beta = (potentials * backward)[pos]
        totals = ((alpha @ exp_trans) * beta).sum(axis=1, keepdims=True)
        trans_grad = observed[pos - 1].T @ observed[pos] - exp_trans * (
            (alpha / totals).T @ beta
        )
        return [np.stack(weight_grads, axis=1), trans_grad]


def fit_crf(
    batches: Iterable[tuple[RaggedArray, np.ndarray, np.ndarray]],
    num_features: int,
    num_labels: int,
    learning_rates: tuple[float, float] = (0.1, 0.5),
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood with AdaGrad.

    Each batch is a ``(features, is_start, labels)`` tuple. The two ``learning_rates`` apply to the
    feature weights and the transition weights respectively.
    """
    params = np.zeros((num_features, num_labels), np.float32), np.zeros(
        (num_labels, num_labels)
    )
    model = LinearChainCRF(*params)
    sq_grad_sums = [np.ones_like(param) for param in params]
    for batch in batches:
        grads = model.gradient(*batch)
        for param, grad, sq_sum, lr in zip(
            params, grads, sq_grad_sums, learning_rates, strict=True
        ):
            sq_sum += grad**2
            param += lr * grad / np.sqrt(sq_sum)
    return model
