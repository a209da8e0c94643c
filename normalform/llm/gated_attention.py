"""A classifier of bags of instances that learns from the bags' labels which instances matter.

It is the model of Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning"
(ICML 2018):

    h = tanh(x E + e)                              each instance is encoded,
    a = softmax((tanh(h V) * sigmoid(h U)) w)      weighted within its bag,
    p = sigmoid(sum(a h) c + b)                    and the weighted sum is scored.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, features: int, random: np.random.Generator) -> "Weights":
        """Weights that give every bag the probability 0.5."""

        def drawn(*shape: int) -> np.ndarray:
            return random.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)

        bias, output, output_bias = (
            np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)
        )
        gated = (
            drawn(_HIDDEN, _ATTENTION),
            drawn(_HIDDEN, _ATTENTION),
            drawn(_ATTENTION),
        )
        return cls(drawn(features, _HIDDEN), bias, *gated, output, output_bias)


class ForwardPass:
    """The model applied to consecutive bags of `sizes` rows of `instances`, none of them empty."""

    def __init__(self, weights: Weights, instances: np.ndarray, sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._bag = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.cumsum(sizes) - sizes
        self._hidden = np.tanh(instances @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._hidden @ weights.content)
        self._gate = _sigmoid(self._hidden @ weights.gate)
        logits = self._content * self._gate @ weights.attention
        shifted = np.exp(logits - np.maximum.reduceat(logits, starts)[self._bag])
        self.attention = shifted / np.add.reduceat(shifted, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._hidden, starts)
        self.probabilities = _sigmoid(
            self._pooled @ weights.output + weights.output_bias
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Of the mean cross-entropy against `labels`."""
        weights = self._weights
        hidden = self._hidden
        content = self._content
        gate = self._gate
        errors = (self.probabilities - labels) / len(labels)
        by_pooled = np.outer(errors, weights.output)[self._bag]
        by_logit = self.attention * (
            (hidden - self._pooled[self._bag]) * by_pooled
        ).sum(axis=1)
        by_gated = np.outer(by_logit, weights.attention)
        by_content = by_gated * gate * (1 - content**2)
        by_gate = by_gated * content * gate * (1 - gate)
        by_hidden = by_content @ weights.content.T + by_gate @ weights.gate.T
        by_input = (by_hidden + self.attention[:, None] * by_pooled) * (1 - hidden**2)
        return Weights(
            encoder=self._instances.T @ by_input,
            encoder_bias=by_input.sum(axis=0),
            content=hidden.T @ by_content,
            gate=hidden.T @ by_gate,
            attention=(content * gate).T @ by_logit,
            output=self._pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )


def fit(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    features: int,
    steps: int = 800,
    learning_rate: float = 0.01,
    penalty: float = 3e-4,
    seed: int = 0,
) -> Weights:
    """Minimize cross-entropy plus a ridge `penalty` with Adam, at a rate that falls to zero."""
    random = np.random.default_rng(seed)
    weights = Weights.untrained(features, random)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1 if bags else 0):
        chosen = random.choice(len(bags), min(len(bags), _BAGS_PER_STEP), replace=False)
        batch = [bags[index] for index in chosen]
        evaluation = ForwardPass(
            weights, np.concatenate(batch), np.array([*map(len, batch)])
        )
        gradients = evaluation.gradients(labels[chosen])
        rate = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (mean, square) in zip(weights, gradients, moments):
            gradient += penalty * weight
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
