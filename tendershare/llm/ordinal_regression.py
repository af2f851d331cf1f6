"""Cumulative-link ordinal regression on sparse rows: P(grade <= k) = sigmoid(threshold[k] - row . weights)."""

from collections import deque
from collections.abc import Callable

import numpy as np

from tendershare.llm.arrays import parent_indices

# The L1 penalty is smoothed within this distance of zero to make it differentiable there.
_ROUNDING = 0.1
_TOLERANCE, _REMEMBERED_STEPS = 1e-6, 10


def cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade <= k) per row and threshold, padded with 0 and 1 so that differences give grade probabilities."""
    return 0.5 + 0.5 * np.tanh(
        (np.concatenate([[-np.inf], thresholds, [np.inf]]) - scores[:, None]) / 2
    )


def fit(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the shared weights and ascending thresholds. ``labels`` are zero-based grade ranks."""
    rows = parent_indices(offsets)
    sample_idx = np.arange(labels.size)
    n_thresholds = labels.max()
    # Frequent features have steep gradients, so rescale the parameters to precondition the optimiser.
    scale = (
        1
        + np.append(
            np.bincount(features, values**2, n_features), [labels.size] * n_thresholds
        )
    ) ** -0.5

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, and the first threshold followed by the gaps (exponentiated to preserve ordering)."""
        weights, raw = np.split(params * scale, [n_features])
        return weights, np.append(raw[:1], np.exp(raw[1:].clip(max=20)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(params)
        cdf = cumulative_probabilities(
            np.bincount(rows, values * weights[features], labels.size), gaps.cumsum()
        )
        lower = cdf[sample_idx, labels]
        upper = cdf[sample_idx, labels + 1]
        likelihood = np.maximum(upper - lower, 1e-300)
        l1 = np.hypot(weights, _ROUNDING)
        d_lower = lower * (1 - lower) / likelihood
        d_upper = -upper * (1 - upper) / likelihood
        d_weights = penalty * weights / l1 - np.bincount(
            features, values * (d_lower + d_upper)[rows], n_features
        )
        d_thresholds = (
            np.bincount(labels, d_upper)[:-1] + np.bincount(labels, d_lower)[1:]
        )
        d_gaps = d_thresholds[::-1].cumsum()[::-1] * np.append(1, gaps[1:])
        return (
            penalty * l1.sum() - np.log(likelihood).sum(),
            np.append(d_weights, d_gaps) * scale,
        )

    weights, gaps = unpack(_minimize(objective, np.zeros(scale.size)))
    return weights, gaps.cumsum()


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the decrease in loss is within tolerance."""
    (loss, gradient), history = objective(params), deque(maxlen=_REMEMBERED_STEPS)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
