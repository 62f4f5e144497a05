import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    tokenize_words,
)
from wardline.llm import queries
from wardline.llm.language_model import END, fit_language_model, score_documents

TRAINING_DOCS = [
    (i, generate_text(i, 150, lang)) for i, lang in enumerate(list(SYLLABLES) * 40)
]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_DOCS for token in [*tokenize_words(text), END]
)
SMALL_MODEL_PARAMS = {
    "states": 4,
    "iterations": 4,
    "own_symbols": 50,
    "shared_words": 200,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_DOCS, 4), **SMALL_MODEL_PARAMS)


def reference_score(model, doc_id, text):
    tokens = [*tokenize_words(text), END]
    vocabulary = model.vocabulary
    distinct_tokens = list(set(tokens))
    symbols = dict(
        zip(distinct_tokens, vocabulary.look_up(pa.array(distinct_tokens))[0])
    )
    message = model.chain.start
    score = 0.0
    base_score = 0.0
    for token in tokens:
        symbol = symbols[token]
        token_prob = (
            TOKEN_COUNTS[token] or vocabulary.unseen[symbol]
        ) / vocabulary.totals[symbol]
        joint = message * model.emission[:, symbol] * token_prob
        score += math.log10(joint.sum())
        base_score += math.log10(
            (TOKEN_COUNTS[token] + 1) / (vocabulary.n_tokens + len(TOKEN_COUNTS) + 1)
        )
        message = joint / joint.sum() @ model.chain.transition
    return (
        doc_id,
        len(tokens),
        sum(t in TOKEN_COUNTS for t in tokens),
        TOKEN_COUNTS.total(),
        base_score,
        score,
    )


def test_edge_case_rows_match_reference(model, odd_documents):
    expected = [reference_score(model, *row[:2]) for row in EDGE_CASE_ROWS]
    assert_same_rows(score_documents(odd_documents, model).drop("perplexity"), expected)


def test_word_probabilities_sum_to_one_in_every_state(model):
    vocabulary = model.vocabulary
    symbols = vocabulary.look_up(pa.array(list(TOKEN_COUNTS)))[0]
    mass = (
        np.bincount(symbols, list(TOKEN_COUNTS.values()), len(vocabulary.totals))
        + vocabulary.unseen
    )
    assert model.emission @ (mass / vocabulary.totals) == pytest.approx(np.ones(4))


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark, model):
    assert list(model.history) == sorted(model.history)
    single_partition = fit_language_model(
        documents(spark, TRAINING_DOCS, 1), **SMALL_MODEL_PARAMS | {"shared_words": 50}
    )
    assert single_partition.history == pytest.approx(model.history, rel=1e-5)
    assert single_partition.chain.transition == pytest.approx(
        model.chain.transition, abs=1e-4
    )


def test_score_depends_on_word_order(spark, model):
    segments = [generate_text("new", 40, language).split() for language in SYLLABLES]
    rows = [(1, " ".join(sum(segments, []))), (2, " ".join(sum(zip(*segments), ())))]
    concatenated, interleaved = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score > interleaved.score + 10


def test_fits_on_edge_case_and_empty_tables(odd_documents, no_documents):
    for train_df in (odd_documents, no_documents):
        fitted_model = fit_language_model(train_df, iterations=1)
        scores = score_documents(odd_documents, fitted_model).collect()
        assert all(-math.inf < row.score < 0 for row in scores)
        assert all(
            row.n_known == row.n_tokens * (train_df is odd_documents) for row in scores
        )
    assert score_documents(no_documents, fitted_model).collect() == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_folder
):
    input_rows = queries.read_table(spark, sample_folder, "documents").collect()
    tokens = {row.doc_id: [*tokenize_words(row.text), END] for row in input_rows}
    scores = queries.document_likelihoods(spark, sample_folder).collect()
    train_counts = Counter(
        token for row in scores if not row.held_out for token in tokens[row.doc_id]
    )
    total = train_counts.total()
    for row in scores:
        frequencies = np.array([train_counts[token] for token in tokens[row.doc_id]])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(frequencies > 0),
            total,
        )
        unigram_probs = (frequencies + 1) / (total + len(train_counts) + 1)
        assert row.base_score == pytest.approx(np.log10(unigram_probs).sum())
    held_out = [row for row in scores if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.95
