"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_HIDDEN, _BATCH, _STEPS = 48, 256, 2500
_RATE, _DECAY = 0.01, 1e-4
_CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, (features - self.center) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features.astype(np.float64)) / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w_hidden, b_hidden, w_out, b_out = weights
    hidden = np.maximum(inputs @ w_hidden + b_hidden, 0)
    return hidden, hidden @ w_out + b_out


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean log loss, with L2 regularisation on both weight matrices."""
    w_hidden, _, w_out, _ = weights
    hidden, logits = _forward(weights, inputs)
    d_logits = (_sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, w_out) * (hidden > 0)
    return [
        inputs.T @ d_hidden + _DECAY * w_hidden,
        d_hidden.sum(axis=0),
        hidden.T @ d_logits + _DECAY * w_out,
        d_logits.sum(),
    ]


def _train(inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Train with Adam on seeded mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    n_features = inputs.shape[1]
    initial = [
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN)),
        [0] * _HIDDEN,
        rng.normal(0, 0.1, _HIDDEN),
        [0],
    ]
    weights = [np.array(values, np.float32) for values in initial]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        learning_rate = (
            _RATE * (1 - step / _STEPS) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature (the divisor of the logits) that minimises log loss.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on a perfectly classified sample.
    """
    if len(set(labels.tolist())) < 2:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(0.25, 8, 101)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray
) -> Network:
    """Train on 80% of the rows and calibrate on the held-out 20%.

    ``feature_scales`` gives the target standard deviation of each feature.
    """
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    center = features.mean(axis=0)
    scale = ((features.std(axis=0) + 1e-3) / feature_scales).astype(np.float32)
    weights = _train(
        (features[~is_holdout] - center) / scale, labels[~is_holdout].astype(np.float32)
    )
    network = Network(center, scale, weights)
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )
