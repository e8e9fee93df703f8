"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 0.05
_INPUT_DROPOUT = 0.2

# Hold out every Nth example of each class from training to fit the temperature.
_CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        hidden = np.maximum(
            (inputs - self.mean) / self.scale @ self.hidden_weights + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int = 0
) -> Network:
    """Train the network on a stratified 80% split and calibrate it on the remainder.

    If either class is missing, the network predicts the smoothed positive class prior for every row.
    """
    n_features = inputs.shape[1]
    n_positive = labels.sum()
    if n_positive in (0, len(labels)):
        prior_logit = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            prior_logit,
        )
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _train_network(
        inputs[~held_out],
        labels[~held_out],
        hidden_units,
        steps,
        np.random.default_rng(seed),
    )
    return network._replace(
        temperature=fit_temperature(network.logits(inputs[held_out]), labels[held_out])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt scaling; otherwise a perfectly separated sample would drive the
    temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _train_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    """Minimise log loss using Adam with decoupled weight decay (AdamW) and linear learning rate decay."""
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0)
    scale = std + std.mean() + 1e-6
    scaled_inputs = (inputs - mean) / scale
    n_features = inputs.shape[1]
    weights = [
        rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, 0.5 / np.sqrt(hidden_units), hidden_units),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = (
            scaled_inputs[indices]
            * (rng.random((_BATCH_SIZE, n_features)) >= _INPUT_DROPOUT)
            / (1 - _INPUT_DROPOUT)
        )
        hidden = np.maximum(batch @ weights[0] + weights[1], 0)
        logit_grads = (
            _sigmoid(hidden @ weights[2] + weights[3]) - labels[indices]
        ) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, weights[2]) * (hidden > 0)
        gradients = (
            batch.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return Network(mean, scale, *weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
