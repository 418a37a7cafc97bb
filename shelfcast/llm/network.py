"""A small two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import sigmoid

_TRAINING_STEPS = 4000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.05
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass
class Network:
    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        seed: int = 0,
    ) -> Network:
        """Train the network, holding out every fifth example of each class to calibrate the temperature.

        Unless both classes are present, the model always predicts the smoothed positive rate (0.5 for empty input).
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        weights = rng.normal(0, num_features**-0.5, (num_features, hidden_size))
        network = cls(
            np.zeros(num_features),
            np.ones(num_features),
            weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            prior_log_odds,
        )
        if not 0 < labels.sum() < len(labels):
            return network

        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
        is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
        network.centre, network.spread = (
            features.mean(axis=0),
            features.std(axis=0) + 1e-6,
        )
        network._descend(
            network._standardise(features[~is_holdout]), labels[~is_holdout], rng
        )
        if is_holdout.any():
            network.temperature = fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            )
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._activations(self._standardise(features)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _standardise(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread

    def _activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy using mini-batch SGD with momentum and linear learning rate decay."""
        parameters = [
            self.hidden_weights,
            self.hidden_biases,
            self.output_weights,
            self.output_bias,
        ]
        velocities = [np.zeros_like(parameter) for parameter in parameters]
        for learning_rate in np.linspace(_LEARNING_RATE, 0, _TRAINING_STEPS):
            batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
            activations = self._activations(inputs[batch_indices])
            output_errors = (
                sigmoid(activations @ self.output_weights + self.output_bias)
                - labels[batch_indices]
            ) / _BATCH_SIZE
            hidden_errors = np.outer(output_errors, self.output_weights) * (
                activations > 0
            )
            gradients = [
                inputs[batch_indices].T @ hidden_errors
                + _WEIGHT_DECAY * self.hidden_weights,
                hidden_errors.sum(axis=0),
                output_errors @ activations + _WEIGHT_DECAY * self.output_weights,
                output_errors.sum(),
            ]
            for parameter, velocity, gradient in zip(parameters, velocities, gradients):
                velocity[...] = _MOMENTUM * velocity - learning_rate * gradient
                parameter += velocity


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled ``logits``.

    Labels are smoothed as in Platt (1999); otherwise perfectly separated logits would drive the temperature to 0.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 185), key=loss))
