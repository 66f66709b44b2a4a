"""A small neural network trained with positive-unlabelled (PU) learning.

Unlabelled data is a mixture in which a fraction ``prior`` is positive. The loss on its negatives
is therefore the loss on all unlabelled data minus ``prior`` times the loss on positives. This
estimate is unbiased, but overfitting drives it below zero, so it is clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The risk is defined over all unlabelled rows, and a full pass computes its exact value and gradient.
Between passes, a sample is used only to estimate how these change with the weights (SVRG; Johnson
and Zhang, 2013). An update is accepted only if the next full pass shows that it lowered the risk.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from cellweave.llm.training import Adam, Weights, sigmoid

_HIDDEN_UNITS = 12
_FIRST_STEPS, _STEPS_PER_PASS = 250, 20
_SEPARATOR_PASSES, _CLASSIFIER_PASSES = 2, 6
_LEARNING_RATE = 0.03
_L2_PENALTY = 1.5

# Maps logits to per-example losses and their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class UnlabelledData(NamedTuple):
    """A function computing ``mean_loss`` over all unlabelled rows, and a sample of those rows."""

    measure: Callable[[Weights, Loss], np.ndarray]
    sample: np.ndarray


def predict(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Return a score between 0 and 1 for each feature row."""
    return sigmoid(_forward(weights, features)[1])


def mean_loss(weights: Weights, features: np.ndarray, loss: Loss) -> np.ndarray:
    """Return one vector holding the mean loss followed by its flattened weight gradients."""
    hidden, logits = _forward(weights, features)
    losses, logit_grads = loss(logits)
    hidden_grads = np.outer(logit_grads, weights["outer"]) * (1 - hidden * hidden)
    sums = [
        losses.sum(),
        (features.T @ hidden_grads).ravel(),
        hidden_grads.sum(axis=0),
        logit_grads @ hidden,
    ]
    return np.hstack([*sums, logit_grads.sum()]).astype(float) / len(features)


def sigmoid_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and derivative for a negative label. A positive's loss is 1 minus this."""
    scores = sigmoid(logits)
    return scores, scores * (1 - scores)


def non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the risk followed by the descent gradient, given each set's mean ``sigmoid_loss``.

    When the negative-class risk is clamped at zero, the gradient pushes that term back up instead.
    """
    negative_risk = unlabelled - prior * positive
    positive_risk = np.append(prior * (1 - positive[0]), -prior * positive[1:])
    if negative_risk[0] < 0:
        return np.append(positive_risk[0], -negative_risk[1:])
    return positive_risk + negative_risk


def fit_separator(
    positives: np.ndarray, unlabelled: UnlabelledData, seed: int = 0
) -> Weights:
    """Fit a positive-vs-unlabelled classifier, which also ranks negatives below positives."""
    rng = np.random.default_rng(seed)
    num_features = positives.shape[1]
    initial_weights = {
        "inner": rng.normal(
            0, 0.3 / np.sqrt(num_features), (num_features, _HIDDEN_UNITS)
        ),
        "inner_bias": np.zeros(_HIDDEN_UNITS),
        "outer": rng.normal(0, 0.3, _HIDDEN_UNITS),
        "outer_bias": np.zeros(1),
    }
    loss_fns = partial(_logistic_loss, -1), partial(_logistic_loss, 1)
    return _minimise(
        initial_weights, positives, unlabelled, loss_fns, np.add, _SEPARATOR_PASSES
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from separator score histograms.

    The fraction of unlabelled rows above any threshold is at least ``prior`` times the fraction of
    positives above it. The estimate is that ratio at the threshold that minimises its upper
    confidence bound (Garg et al., 2021).
    """
    counts = np.stack([positive_counts, unlabelled_counts])
    totals = counts.sum(axis=1, keepdims=True)
    tail_fractions = counts[:, ::-1].cumsum(axis=1) / totals
    positive_tail, unlabelled_tail = tail_fractions[:, tail_fractions[0] > 0]
    uncertainty = np.sqrt(2 / totals).sum()
    best_index = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_index] / positive_tail[best_index]))


def fit_classifier(
    initial_weights: Weights,
    positives: np.ndarray,
    unlabelled: UnlabelledData,
    prior: float,
) -> Weights:
    """Minimise the non-negative risk under the sigmoid loss, warm-starting from a separator."""
    loss_fns = (sigmoid_loss, sigmoid_loss)
    risk_fn = partial(non_negative_risk, prior=prior)
    return _minimise(
        initial_weights, positives, unlabelled, loss_fns, risk_fn, _CLASSIFIER_PASSES
    )


def _logistic_loss(sign: int, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, sign * logits), sign * sigmoid(sign * logits)


def _forward(weights: Weights, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ weights["inner"] + weights["inner_bias"])
    return hidden, hidden @ weights["outer"] + weights["outer_bias"]


def _minimise(
    initial_weights: Weights,
    positives: np.ndarray,
    unlabelled: UnlabelledData,
    loss_fns: tuple[Loss, Loss],
    risk_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_passes: int,
) -> Weights:
    """Minimise ``risk_fn``, which combines the mean losses of the positive and unlabelled rows."""
    positive_loss = partial(
        mean_loss, features=positives.astype(np.float32), loss=loss_fns[0]
    )
    sample_loss = partial(
        mean_loss, features=unlabelled.sample.astype(np.float32), loss=loss_fns[1]
    )
    penalties = {
        name: _L2_PENALTY / len(positives) * ("bias" not in name)
        for name in initial_weights
    }
    split_indices = np.cumsum([values.size for values in initial_weights.values()])

    def run_steps(
        start_weights: Weights,
        correction: np.ndarray | int,
        num_steps: int,
        lr_scale: float,
    ) -> Weights:
        weights = {
            name: values.astype(np.float32) for name, values in start_weights.items()
        }
        optimiser = Adam(weights, lr_scale * _LEARNING_RATE)
        for _ in range(num_steps):
            gradient = risk_fn(
                positive_loss(weights), sample_loss(weights) + correction
            )[1:]
            weights_and_grads = zip(weights.items(), np.split(gradient, split_indices))
            optimiser.step(
                {
                    k: g.reshape(w.shape) + penalties[k] * w
                    for (k, w), g in weights_and_grads
                }
            )
        return weights

    def evaluate(weights: Weights) -> tuple[float, np.ndarray]:
        """Return the penalised risk over all rows and the SVRG correction (full minus sample)."""
        full_loss = unlabelled.measure(weights, loss_fns[1])
        penalty = sum(
            penalties[name] * np.sum(w * w) / 2 for name, w in weights.items()
        )
        return risk_fn(positive_loss(weights), full_loss)[
            0
        ] + penalty, full_loss - sample_loss(weights)

    weights, lr_scale = run_steps(initial_weights, 0, _FIRST_STEPS, 1), 0.1
    best_risk, correction = evaluate(weights)
    for _ in range(num_passes):
        new_weights = run_steps(weights, correction, _STEPS_PER_PASS, lr_scale)
        new_risk, new_correction = evaluate(new_weights)
        if new_risk < best_risk:
            weights, best_risk, correction, lr_scale = (
                new_weights,
                new_risk,
                new_correction,
                2 * lr_scale,
            )
        else:
            lr_scale /= 4
    return weights
