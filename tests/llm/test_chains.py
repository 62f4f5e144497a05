from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from wardline.llm.arrays import lengths_to_offsets
from wardline.llm.chains import MarkovChain
from wardline.llm.crf import Crf
from wardline.llm.words import FeatureConfig, WordBatch


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    chain = MarkovChain(rng.random(3), rng.random((3, 3)))
    offsets = lengths_to_offsets([0, 4, 1, 0, 6, 0])
    evidence = rng.random((3, offsets[-1]))
    marginals = np.zeros_like(evidence)
    transitions = np.zeros((3, 3))
    likelihoods = []
    for positions in map(np.arange, offsets, offsets[1:]):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = [
            chain.start[p[:1]].prod()
            * chain.transition[p[:-1], p[1:]].prod()
            * evidence[p, positions].prod()
            for p in paths
        ]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            marginals[path, positions] += weight / likelihoods[-1]
            np.add.at(transitions, (path[:-1], path[1:]), weight / likelihoods[-1])
    posterior = chain.posterior(evidence, offsets)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transitions)
    assert posterior.starts == pytest.approx(marginals[:, [0, 4, 5]].sum(axis=1))
    assert chain.log_likelihoods(evidence, offsets) == pytest.approx(
        np.log(likelihoods)
    )


def test_long_slow_mixing_chain_is_exact_across_lanes():
    chain = MarkovChain(np.array([0.9, 0.1]), np.array([[1, 1e-7], [1e-7, 1]]))
    evidence = np.random.default_rng(1).uniform(0.99e-3, 1e-3, (2, 5000))
    message, expected = chain.start, 0.0
    for column in evidence.T:
        expected += np.log(scale := message @ column)
        message = message * column / scale @ chain.transition
    [actual] = chain.log_likelihoods(evidence, np.array([0, 5000]))
    assert actual == pytest.approx(expected, rel=1e-13)


def test_crf_gradient_matches_finite_differences():
    words = WordBatch.of(pa.array(["ab abc b", "", "c ab"]))
    labels = np.array([0, 1, 1, 1, 0])
    crf = Crf.untrained(FeatureConfig((1, 2), (1,), bits=3), 2)
    for param in crf.parameters:
        param[:] = np.random.default_rng(param.size).normal(size=param.shape)

    def loss():
        word_types, columns = crf.features.of(words)
        unary = [
            crf.weights[:, columns[word_types == k]].sum(axis=1) + crf.bias
            for k in words.kinds
        ]

        def score(path):
            transitions = sum(crf.transition[path[i - 1], path[i]] for i in (1, 2, 4))
            starts = crf.start[path[0]] + crf.start[path[3]]
            return (
                starts
                + transitions
                + sum(scores[label] for scores, label in zip(unary, path))
            )

        return np.logaddexp.reduce([*map(score, product((0, 1), repeat=5))]) - score(
            labels
        )

    active_features, gradients = crf.gradient(words, labels)
    dense_gradient = np.zeros_like(crf.weights)
    dense_gradient[:, active_features] = gradients[0]
    for param, gradient in zip(crf.parameters, [dense_gradient, *gradients[1:]]):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_words_are_runs_of_letters_and_combining_marks():
    texts = ["Ab, aB1😀é́x", "", "́ 42", "中文 ab"]
    words = WordBatch.of(pa.array(texts))
    assert words.counts.tolist() == [3, 0, 0, 2]
    assert list(zip(words.starts, words.ends)) == [
        (0, 2),
        (4, 6),
        (8, 11),
        (0, 2),
        (3, 5),
    ]
    assert words.kinds[0] == words.kinds[1] == words.kinds[4]
