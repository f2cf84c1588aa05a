"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A label sequence's score is the sum of the unary
scores of its positive elements, plus ``coupling`` for each adjacent pair with the same label. With binary labels, each
message of the forward-backward algorithm is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def compute_marginals(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Return each element's positive-label marginal probability, for concatenated sequences of the given lengths."""
    forward, backward = _forward_backward(unary_scores, lengths, coupling)
    return _sigmoid(forward + backward - unary_scores)


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximizing conditional log-likelihood with an L2 ``penalty``."""
    pair_starts = np.ones(len(labels), bool)
    pair_starts[np.cumsum(lengths[lengths > 0]) - 1] = False
    pair_starts = np.flatnonzero(pair_starts)
    observed_matches = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = features @ params[:-1]
        coupling = params[-1]
        forward, backward = _forward_backward(unary_scores, lengths, coupling)
        transition_scores = np.zeros(len(labels))
        transition_scores[pair_starts] = coupling
        loss = (
            np.logaddexp(forward, transition_scores).sum()
            - unary_scores @ labels
            - coupling * observed_matches
        )
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        expected_matches = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        ).sum()
        gradient = np.append(
            (_sigmoid(forward + backward - unary_scores) - labels) @ features,
            expected_matches - observed_matches,
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    fitted_params = _minimize_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def _forward_backward(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's forward (prefix) and backward (suffix) log-odds. Both include its own unary score."""
    order = np.argsort(lengths)
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    forward = unary_scores.astype(np.float64)
    backward = unary_scores.astype(np.float64)
    for log_odds, starts, direction in (
        (forward, ends - lengths, 1),
        (backward, ends - 1, -1),
    ):
        for step in range(1, lengths.max(initial=0)):
            indices = starts[lengths.searchsorted(step, "right") :] + direction * step
            prev_log_odds = log_odds[indices - direction]
            log_odds[indices] += np.logaddexp(
                prev_log_odds + coupling, 0
            ) - np.logaddexp(prev_log_odds, coupling)
    return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= 1e-5 * loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
