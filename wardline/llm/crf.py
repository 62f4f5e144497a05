"""A linear-chain conditional random field over words.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardline.llm.chains import MarkovChain, Posterior
from wardline.llm.words import FeatureConfig, WordBatch

LabelledBatch = tuple[WordBatch, np.ndarray]
"""A batch of word sequences with one label per word."""

_MIN_STEPS = 60


@dataclass(frozen=True)
class Crf:
    """A CRF model with per-label feature weights, biases, start scores and transition scores."""

    features: FeatureConfig
    weights: np.ndarray
    bias: np.ndarray
    start: np.ndarray
    transition: np.ndarray

    @classmethod
    def untrained(cls, features: FeatureConfig, n_labels: int) -> Crf:
        shapes = (n_labels, 2**features.bits), n_labels, n_labels, (n_labels, n_labels)
        return cls(features, *map(np.zeros, shapes))

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.weights, self.bias, self.start, self.transition

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return the probability of each label (rows) per word (columns), given the full text."""
        return self._posterior(words, *self.features.of(words)).marginals

    def gradient(
        self, words: WordBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the active feature indices and the gradient of the negative log-likelihood.

        The gradient is the expected counts minus the observed counts. It covers the active columns
        of ``weights`` and all other ``parameters``.
        """
        word_types, feature_ids = self.features.of(words)
        posterior = self._posterior(words, word_types, feature_ids)
        residuals = posterior.marginals
        n_labels = len(self.bias)
        residuals[labels, np.arange(len(labels))] -= 1
        active_ids, feature_ids = np.unique(feature_ids, return_inverse=True)
        type_residuals = (
            np.bincount(words.kinds, row, words.n_kinds) for row in residuals
        )
        weight_grads = [
            np.bincount(feature_ids, row[word_types], len(active_ids))
            for row in type_residuals
        ]

        is_first = np.zeros(len(labels), bool)
        is_first[words.offsets[:-1][words.counts > 0]] = True
        transition_ids = (labels[:-1] * n_labels + labels[1:])[~is_first[1:]]
        return active_ids, [
            np.array(weight_grads),
            residuals.sum(axis=1),
            posterior.starts - np.bincount(labels[is_first], minlength=n_labels),
            posterior.transitions
            - np.bincount(transition_ids, minlength=n_labels**2).reshape(n_labels, -1),
        ]

    def _posterior(
        self, words: WordBatch, word_types: np.ndarray, feature_ids: np.ndarray
    ) -> Posterior:
        scores = np.array(
            [
                np.bincount(word_types, row[feature_ids], words.n_kinds)
                for row in self.weights
            ]
        )
        scores = scores + self.bias[:, None]
        emissions = np.exp(scores - scores.max(axis=0)).take(words.kinds, axis=1)
        return MarkovChain(np.exp(self.start), np.exp(self.transition)).posterior(
            emissions, words.offsets
        )


def fit_crf(
    batches: Sequence[LabelledBatch],
    features: FeatureConfig,
    n_labels: int,
    epochs: int,
    rate: float,
) -> Crf:
    """Maximise the conditional likelihood of the labels with AdaGrad, one step per batch.

    With few batches, training runs for more than ``epochs`` passes. The result is deterministic.
    """
    crf = Crf.untrained(features, n_labels)
    if not batches:
        return crf
    label_counts = 1 + sum(
        np.bincount(labels, minlength=n_labels) for _, labels in batches
    )
    crf.bias[:] = np.log(label_counts / label_counts.sum())
    accumulators = [np.ones_like(param) for param in crf.parameters]
    rng = np.random.default_rng(0)
    for _ in range(max(epochs, _MIN_STEPS // len(batches))):
        for batch_index in rng.permutation(len(batches)):
            active_ids, grads = crf.gradient(*batches[batch_index])
            update_indices = [(slice(None), active_ids), ..., ..., ...]
            for param, accumulator, index, grad in zip(
                crf.parameters, accumulators, update_indices, grads
            ):
                accumulator[index] += grad**2
                param[index] -= rate * grad / np.sqrt(accumulator[index])
    return crf
