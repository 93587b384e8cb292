"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

The score of a label sequence is the sum of the ``emissions`` at positions labelled 1, plus ``transition_weight`` for
each adjacent pair with the same label. With two labels, each forward or backward message is a single log-odds value.
"""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 300
_GRADIENT_TOLERANCE = 1e-5


class ChainBatch:
    """Concatenated chains of the given lengths. Each forward-backward step processes all chains at once."""

    def __init__(self, lengths: np.ndarray) -> None:
        lengths = lengths[lengths > 0]
        self.lasts = np.cumsum(lengths) - 1
        self.firsts = self.lasts - lengths + 1
        self.links = np.delete(np.arange(lengths.sum()), self.lasts)
        self._longest_first = np.argsort(-lengths)
        self._n_longer = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]

    def forward_backward(
        self, emissions: np.ndarray, transition_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds of label 1 at each position, both including its own emission."""
        forward = emissions.copy()
        backward = emissions.copy()
        for log_odds, starts, direction in (
            (forward, self.firsts, 1),
            (backward, self.lasts, -1),
        ):
            positions = starts[self._longest_first]
            for n_chains in self._n_longer:
                prev = log_odds[positions[:n_chains]]
                positions = positions[:n_chains] + direction
                log_odds[positions] += np.logaddexp(
                    prev + transition_weight, 0
                ) - np.logaddexp(prev, transition_weight)
        return forward, backward

    def marginals(self, emissions: np.ndarray, transition_weight: float) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole chain."""
        forward, backward = self.forward_backward(emissions, transition_weight)
        return _sigmoid(forward + backward - emissions)

    def log_loss(
        self, parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient. The last parameter is the transition weight."""
        emissions = features @ parameters[:-1]
        transition_weight = parameters[-1]
        forward, backward = self.forward_backward(emissions, transition_weight)
        left = forward[self.links]
        right = backward[self.links + 1]
        log_partition = (
            np.logaddexp(left, transition_weight).sum()
            + np.logaddexp(forward[self.lasts], 0).sum()
        )
        n_same_label = np.count_nonzero(labels[self.links] == labels[self.links + 1])
        expected_same_label = _sigmoid(
            transition_weight
            + np.logaddexp(left + right, 0)
            - np.logaddexp(left, right)
        ).sum()
        residuals = _sigmoid(forward + backward - emissions) - labels
        loss = log_partition - emissions @ labels - transition_weight * n_same_label
        return loss, np.append(residuals @ features, expected_same_label - n_same_label)

    def fit(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> tuple[np.ndarray, float]:
        """Fit and return the feature weights and transition weight by L2-regularised maximum likelihood."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self.log_loss(parameters, features, labels)
            n_chains = max(len(self.firsts), 1)
            loss = loss + l2_penalty / 2 * parameters @ parameters
            gradient = gradient + l2_penalty * parameters
            return loss / n_chains, gradient / n_chains

        parameters = _minimize(objective, np.zeros(features.shape[1] + 1))
        return parameters[:-1], float(parameters[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex ``objective`` that returns its value and gradient."""
    value, gradient = objective(point)
    identity = inverse_hessian = np.eye(len(point))
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 0:
            break
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
        point, (value, gradient) = point + step, trial
    return point
