"""Shared utilities for model training and calibration."""

import numpy as np

_CALIBRATION_PENALTY = 0.1
_NEWTON_STEPS = 30

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit coefficients that map rows of scores to calibrated logits (Platt, 1999).

    The last element of the result is the intercept.
    """
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(inputs.shape[1])
    penalty = _CALIBRATION_PENALTY * np.eye(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + penalty @ coefs
        )
    return coefs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay and in-place updates."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: float = 0.0
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr_scale: float = 1.0) -> None:
        """Update the weights that have a gradient, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        lr = lr_scale * self._rate
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            weights = self._weights[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            weights -= lr * (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
                + self._decay * weights
            )
