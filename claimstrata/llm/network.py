"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 8, 61)

# L2 regularisation strength, expressed as a row count so that its effect shrinks as the training set grows.
_PRIOR_ROWS = 0.5

# Avoid amplifying low-variance features. On small training sets, their noise would dominate the informative ones.
_MIN_SCALE = 0.25

# Clip features at this many standard deviations so that a single outlier cannot determine the prediction.
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        seed: int = 0,
    ) -> Network:
        """Train on all rows and calibrate the temperature on out-of-fold logits.

        If either class is missing, return a constant model that predicts the Laplace-smoothed positive rate.
        """
        if len(np.unique(labels)) < 2:
            log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
            dim = inputs.shape[1]
            return cls(
                np.zeros(dim),
                np.ones(dim),
                (np.zeros((dim, 1)), np.zeros(1), np.zeros(1), log_odds),
            )
        rng = np.random.default_rng(seed)
        folds = np.empty(len(labels), int)
        oof_logits = np.empty(len(labels))
        folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
        for fold in np.unique(folds):
            is_val = folds == fold
            oof_logits[is_val] = cls._trained(
                inputs[~is_val], labels[~is_val], hidden_size, rng
            ).logits(inputs[is_val])
        return replace(
            cls._trained(inputs, labels, hidden_size, rng),
            temperature=best_temperature(oof_logits, labels),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        return self._forward(self._standardised(inputs))[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)

    @classmethod
    def _trained(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> Network:
        """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
        n_rows, dim = inputs.shape
        weights = (
            rng.normal(0, dim**-0.5, (dim, hidden_size)),
            np.zeros(hidden_size),
            rng.normal(0, hidden_size**-0.5, hidden_size),
            np.zeros(1),
        )
        network = cls(
            inputs.mean(axis=0), np.maximum(inputs.std(axis=0), _MIN_SCALE), weights
        )
        inputs = network._standardised(inputs)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(n_rows, size=min(n_rows, _BATCH_ROWS))
            gradients = network._gradients(
                inputs[batch_indices], labels[batch_indices], _PRIOR_ROWS / n_rows
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> tuple[np.ndarray, ...]:
        hidden_weights, _, output_weights, _ = self.weights
        hidden, logits = self._forward(inputs)
        output_errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_errors + l2_penalty * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ output_errors + l2_penalty * output_weights,
            output_errors.sum(keepdims=True),
        )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's label smoothing guards against perfect separation."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
