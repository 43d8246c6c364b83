"""A log-bilinear model of word classes, trained with noise-contrastive estimation.

Frequent words are a class each; class 0 is all rarer words. The two classes before
a word, each weighted by its place, predict a vector; its products with the classes'
output vectors, plus biases, score the next class. Training tells real next words
from noise words. Scoring divides by the exact sum over all classes: contexts are
pairs of classes, so batched matrix products give that sum for each pair at once.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np


@dataclass
class WordModel:
    inputs: np.ndarray  # classes x width
    outputs: np.ndarray  # classes x width
    places: np.ndarray  # 2 x width
    biases: np.ndarray  # classes
    frequency: np.ndarray  # classes; the noise distribution, never trained

    @classmethod
    def start(cls, counts: np.ndarray, width: int = 16) -> WordModel:
        """An untrained model that predicts the classes' frequencies."""
        random = np.random.default_rng(0)
        share = (counts + 1) / (counts + 1).sum()
        small = lambda: random.normal(0, 0.1, (len(counts), width)).astype(np.float32)
        ones = np.ones((2, width), np.float32)
        return cls(small(), small(), ones, np.log(share).astype(np.float32), share)

    def vector(self) -> np.ndarray:
        """All trained numbers in one row."""
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)[:-1]])

    def with_vector(self, vector: np.ndarray) -> WordModel:
        trained, start = [], 0
        for field in fields(self)[:-1]:
            old = getattr(self, field.name)
            trained.append(vector[start : start + old.size].reshape(old.shape).astype(np.float32))
            start += old.size
        return WordModel(*trained, self.frequency)

    def context(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.inputs[last] * self.places[0] + self.inputs[before] * self.places[1]

    def normalisers(self) -> np.ndarray:
        """The logarithm of the sum over all classes, for each pair (last, before) of classes."""
        classes = np.arange(len(self.biases))
        rows = []
        for last in classes:
            scores = self.context(np.full(len(classes), last), classes) @ self.outputs.T
            rows.append(np.log(np.exp(scores + self.biases).sum(1)))
        return np.stack(rows)

    def log_chances(
        self, last: np.ndarray, before: np.ndarray, word: np.ndarray, normalisers: np.ndarray
    ) -> np.ndarray:
        """The natural log-probability of each word's class after the two before it."""
        scores = np.einsum("ij,ij->i", self.context(last, before), self.outputs[word])
        return scores + self.biases[word] - normalisers[last, before]


class Trainer:
    """Noise-contrastive steps with a step size of its own for each number."""

    def __init__(self, model: WordModel, noise: int = 32, rate: float = 0.05, seed: int = 0):
        self.model, self.noise, self.rate = model, noise, rate
        self.random = np.random.default_rng(seed)
        self.edges = np.cumsum(model.frequency)
        self.log_noise = np.log(noise * model.frequency).astype(np.float32)
        self.squares = [np.full_like(a, 1e-6) for a in self._trained()]

    def _trained(self) -> list[np.ndarray]:
        return [getattr(self.model, f.name) for f in fields(self.model)[:-1]]

    def _by_class(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        n = len(self.model.biases)
        return np.stack([np.bincount(classes, column, n) for column in rows.T], 1)

    def step(self, last: np.ndarray, before: np.ndarray, word: np.ndarray) -> None:
        m = self.model
        drawn = np.searchsorted(self.edges, self.random.random(self.noise) * self.edges[-1])
        drawn = np.minimum(drawn, len(self.edges) - 1)
        context = m.context(last, before)
        real = np.einsum("ij,ij->i", context, m.outputs[word]) + m.biases[word]
        fake = context @ m.outputs[drawn].T + m.biases[drawn]
        # Derivatives of the log-likelihood that real words are real and noise words noise.
        up = 1 / (1 + np.exp(np.clip(real - self.log_noise[word], -30, 30)))
        down = -1 / (1 + np.exp(np.clip(self.log_noise[drawn] - fake, -30, 30)))
        back = up[:, None] * m.outputs[word] + down @ m.outputs[drawn]
        classes = np.concatenate([word, drawn])
        outputs = np.concatenate([up[:, None] * context, down.T @ context])
        biases = np.concatenate([up, down.sum(0)])
        changes = [
            self._by_class(last, back * m.places[0]) + self._by_class(before, back * m.places[1]),
            self._by_class(classes, outputs),
            np.stack([(back * m.inputs[c]).sum(0) for c in (last, before)]),
            np.bincount(classes, biases, len(m.biases)),
        ]
        for array, square, change in zip(self._trained(), self.squares, changes, strict=True):
            change = change / len(word)
            square += change**2
            array += self.rate * change / np.sqrt(square)
