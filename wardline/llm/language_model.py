"""A hidden Markov language model, trained with Baum-Welch on a full corpus.

Texts are ASCII-lowercased and tokenized into words plus one end token. Each hidden state emits a
symbol: frequent words have dedicated symbols, and other words map to a suffix bucket. Within a
bucket, a word's probability is proportional to its exact corpus count, with mass reserved for
unseen words based on the number of singletons. The counts grow with the corpus, so they are stored
in a table. A bounded subset is broadcast to the executors, and the rest are looked up with a join.

See Rabiner, "A Tutorial on Hidden Markov Models", Proceedings of the IEEE 1989.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import arrays, corpus
from wardline.llm.chains import MarkovChain
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.sources.scratch import delete_materialized

END = ""
"""The end-of-text token, which cannot collide with a word."""

_SUFFIX_BUCKETS = 4096
_SUFFIX_BYTES = 3
_MAX_SHARED_WORD_BYTES = 64
_MIN_SYMBOL_COUNT = 5
_PRIOR_TOKENS_PER_SYMBOL = 0.25
_CHUNK_BYTES = 4 * 1024 * 1024
_EVIDENCE_BYTES = 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent short ``words`` and their ``counts``.

    The first ``n_own`` words have dedicated symbols; the remaining symbols are suffix buckets. For
    each symbol, ``unseen`` is the pseudocount of a word not seen in training, and ``totals`` is
    that pseudocount plus the counts of the symbol's words.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    unseen: np.ndarray
    totals: np.ndarray
    n_tokens: int
    n_distinct: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count (0 if out of vocabulary). Words must be distinct."""
        query_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        ranks = np.full(len(words), len(self.words))
        ranks[query_indices[query_indices >= 0]] = np.flatnonzero(query_indices >= 0)
        symbols = np.where(
            ranks < self.n_own, ranks, self.n_own + _hash_suffixes(words)
        )
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: all word ``counts``, the hidden state ``chain`` and its ``emission`` matrix.

    ``history`` is the natural log-likelihood of the training symbols before each iteration.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    chain: MarkovChain
    emission: np.ndarray
    history: tuple[float, ...]


def fit_language_model(
    documents: DataFrame,
    *,
    states: int = 8,
    iterations: int = 5,
    own_symbols: int = 16_384,
    shared_words: int = 300_000,
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens and train the model with one full-corpus Baum-Welch pass per iteration.

    Up to ``own_symbols`` words get dedicated emission probabilities. The counts of up to
    ``shared_words`` words are broadcast to the executors; this limit does not affect scores.
    Duplicate rows are counted each time. With no documents, every token is unseen and equally
    likely.
    """
    if states < 1 or not 0 <= own_symbols <= min(shared_words, 2**16 - _SUFFIX_BUCKETS):
        raise ValueError(
            f"there can be {2**16 - _SUFFIX_BUCKETS} own symbols, all among the shared words"
        )
    texts_df = documents.select(corpus.clean_text_column(text_column).alias("text"))
    counts_df = corpus.stored(_count_words(texts_df), "word-counts")
    vocabulary = _build_vocabulary(counts_df, own_symbols, shared_words)
    sequences_df = corpus.stored(
        _encode_symbol_sequences(texts_df, vocabulary), "symbols"
    )

    # Initialise states as perturbed unigram models with a high self-transition probability.
    unigram = vocabulary.totals / vocabulary.totals.sum()
    emission = _normalise_rows(
        unigram * np.random.default_rng(0).lognormal(0, 1, (states, len(unigram)))
    )
    chain = MarkovChain(
        _normalise_rows(np.ones(states)), 0.98 * np.eye(states) + 0.02 / states
    )
    history = []
    for _ in range(iterations):
        expected_counts = _compute_expected_counts(sequences_df, chain, emission)
        emission_counts, transition_counts, start_counts, log_likelihood = np.split(
            expected_counts, [-states - 2, -2, -1], axis=1
        )
        emission = _normalise_rows(
            emission_counts + _PRIOR_TOKENS_PER_SYMBOL * len(unigram) * unigram
        )
        chain = MarkovChain(
            _normalise_rows(start_counts.ravel() + 1),
            _normalise_rows(transition_counts + 1),
        )
        history.append(float(log_likelihood.sum()))
    delete_materialized(sequences_df)
    return LanguageModel(counts_df, vocabulary, chain, emission, tuple(history))


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each full document with the forward algorithm, summing over all state paths.

    Returns the id; ``n_tokens``; ``n_known``, the number of those seen in training;
    ``train_tokens``; ``base_score``, the log10 probability under an add-one unigram model;
    ``score``, the log10 probability under the hidden Markov model; and its per-token
    ``perplexity``.

    Null or empty texts consist of the end token only. Scaling prevents underflow on long texts.
    Rows are scored independently, so null ids and duplicate rows are preserved. When assigning
    symbols, ties in word count are broken alphabetically. Empty input gives an empty result, and
    other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    vocabulary = model.vocabulary
    broadcast_model = sc.broadcast((vocabulary, model.chain, model.emission))
    schema = (
        "n_tokens long, n_known long, add_one double, score double, "
        "unlisted array<struct<word: string, assumed: long>>"
    )
    score_udf = corpus.make_text_udf(
        lambda texts: _scores(texts, *broadcast_model.value), schema, _CHUNK_BYTES
    )
    texts_df = corpus.select_id_and_text(documents, id_column, text_column)
    partial_scores_df = corpus.materialize_with_row_ids(
        corpus.select_result_fields(texts_df, "id", score_udf("text")), "scores"
    )

    unlisted_df = partial_scores_df.selectExpr("row", "inline(unlisted)")
    corrections_df = aggregate(
        skew_safe_join(
            unlisted_df, model.counts.select("word", "count"), ["word"], "inner"
        ),
        ["row"],
        more_known="count(1)",
        more_add_one="sum(log10(count + 1))",
        more_score="sum(log10(count / assumed))",
    )
    smoothed_total = vocabulary.n_tokens + vocabulary.n_distinct + 1
    scores_df = partial_scores_df.join(corrections_df, "row", "left").selectExpr(
        "id",
        "n_tokens",
        "n_known + nvl(more_known, 0) AS n_known",
        f"{vocabulary.n_tokens}L AS train_tokens",
        f"add_one + nvl(more_add_one, 0) - n_tokens * log10({smoothed_total}) AS base_score",
        "score + nvl(more_score, 0) AS score",
    )
    scores_df = scores_df.selectExpr("*", "power(10, -score / n_tokens) AS perplexity")
    return scores_df.withColumnRenamed("id", id_column)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, and the texts as a ragged array of indices into them."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct_tokens = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END])]
    )
    token_ids = np.insert(
        encoded.indices.to_numpy(), offsets[1:], len(distinct_tokens) - 1
    )
    return distinct_tokens, token_ids, offsets + np.arange(len(offsets))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    content, offsets = arrays.to_byte_buffer(words)
    lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    suffixes = content[arrays.concat_ranges(offsets[1:] - lengths, lengths)]
    return (
        arrays.segment_hashes(suffixes, arrays.lengths_to_offsets(lengths))
        % _SUFFIX_BUCKETS
    ).astype(np.int32)


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch_words(batches: corpus.Batches) -> corpus.Batches:
        for batch in filter(len, batches):
            chunk_counts = []
            for chunk in arrays.chunk_texts(batch["text"], _CHUNK_BYTES):
                distinct_tokens, token_ids, _ = _tokenize(batch["text"][chunk])
                chunk_counts.append(
                    pa.table({"word": distinct_tokens, "n": np.bincount(token_ids)})
                )
            by_word = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
            for sums in by_word.aggregate([("n", "sum")]).to_batches():
                words, counts = sums["word"], sums["n_sum"]
                yield pa.record_batch(
                    {"word": words, "ending": _hash_suffixes(words), "n": counts}
                )

    partial_counts_df = corpus.map_batches(
        texts_df, count_batch_words, "word string, ending int, n long"
    )
    return aggregate(
        partial_counts_df.repartition("word"), ["word", "ending"], count="sum(n)"
    )


def _build_vocabulary(
    counts_df: DataFrame, own_symbols: int, shared_words: int
) -> Vocabulary:
    # Derive a minimum count from the count histogram so that each task contributes fewer top-k
    # candidates. The histogram has at most sqrt(2 * tokens) rows.
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    count_values, words_per_count = (column.to_numpy() for column in histogram)
    min_count = count_values[
        arrays.lengths_to_offsets(words_per_count)[:-1] < shared_words
    ].min(initial=2**62)
    top_words = counts_df.filter(
        f"count >= {min_count} AND octet_length(word) <= {_MAX_SHARED_WORD_BYTES}"
    )
    top_words = top_words.orderBy(F.desc("count"), "word").limit(shared_words).toArrow()
    top_counts = top_words["count"].to_numpy()
    n_own = min(own_symbols, int(np.count_nonzero(top_counts >= _MIN_SYMBOL_COUNT)))

    suffix_stats_df = aggregate(
        counts_df, ["ending"], total="sum(count)", once="count_if(count = 1)"
    )
    buckets, bucket_totals, singleton_counts = (
        column.to_numpy() for column in suffix_stats_df.toArrow()
    )
    totals = np.zeros(_SUFFIX_BUCKETS, np.int64)
    unseen = np.ones(_SUFFIX_BUCKETS, np.int64)
    totals[buckets], unseen[buckets] = bucket_totals, singleton_counts + 1
    np.subtract.at(totals, top_words["ending"].to_numpy()[:n_own], top_counts[:n_own])
    return Vocabulary(
        words=top_words["word"].combine_chunks().cast(pa.string()),
        counts=top_counts,
        n_own=n_own,
        unseen=np.append(np.zeros(n_own, np.int64), unseen),
        totals=np.append(top_counts[:n_own], totals + unseen),
        n_tokens=int(bucket_totals.sum()),
        n_distinct=int(words_per_count.sum()),
    )


def _encode_symbol_sequences(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as 16-bit ``symbols`` to avoid tokenizing it again in every iteration."""
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_symbols(texts: pa.Array) -> pa.Array:
        distinct_tokens, token_ids, offsets = _tokenize(texts)
        return arrays.to_binary_array(
            broadcast_vocabulary.value.look_up(distinct_tokens)[0].astype("<u2")[
                token_ids
            ],
            offsets,
        )

    encode_udf = corpus.make_text_udf(encode_symbols, "binary", _CHUNK_BYTES)
    return texts_df.select(encode_udf("text").alias("symbols"))


def _compute_expected_counts(
    sequences_df: DataFrame, chain: MarkovChain, emission: np.ndarray
) -> np.ndarray:
    """Run the E-step, returning each state's expected emission, transition and start counts.

    The last column sums to the log-likelihood. Each task accumulates partial sums over its texts,
    which are then aggregated with a shuffle keyed on the matrix column index.
    """
    n_states, n_symbols = emission.shape
    shape = n_states, n_symbols + n_states + 2
    state_columns = [f"state_{state}" for state in range(n_states)]
    broadcast_emission = sequences_df.sparkSession.sparkContext.broadcast(
        emission.astype(np.float32)
    )

    def accumulate_counts(batches: corpus.Batches) -> corpus.Batches:
        sums = np.zeros(shape)
        for batch in batches:
            lengths = pc.binary_length(batch["symbols"]).to_numpy() // 2
            for chunk in arrays.chunk_by_size(
                lengths, _EVIDENCE_BYTES // broadcast_emission.value[:, 0].nbytes
            ):
                content, offsets = arrays.to_byte_buffer(batch["symbols"][chunk])
                symbols = content.view("<u2").astype(np.intp)
                posterior = chain.posterior(
                    broadcast_emission.value.take(symbols, axis=1), offsets // 2
                )
                for state, marginals in enumerate(posterior.marginals):
                    sums[state, :n_symbols] += np.bincount(
                        symbols, marginals, n_symbols
                    )
                sums[:, n_symbols:-1] += np.column_stack(
                    [posterior.transitions, posterior.starts]
                )
                sums[0, -1] += posterior.log_likelihood
        nonzero_columns = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_columns, *np.ascontiguousarray(sums[:, nonzero_columns])],
            ["place", *state_columns],
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in state_columns)])
    partial_sums_df = corpus.map_batches(sequences_df, accumulate_counts, schema)
    totals = aggregate(
        partial_sums_df, ["place"], **{name: f"sum({name})" for name in state_columns}
    ).toArrow()
    broadcast_emission.unpersist()
    expected_counts = np.zeros(shape)
    expected_counts[:, totals["place"].to_numpy()] = [
        totals[name].to_numpy() for name in state_columns
    ]
    return expected_counts


def _scores(
    texts: pa.Array, vocabulary: Vocabulary, chain: MarkovChain, emission: np.ndarray
) -> pa.Array:
    """Compute provisional scores, treating words outside the broadcast vocabulary as unseen.

    These words are returned in ``unlisted`` with their ``assumed`` counts for later correction.
    """
    distinct_tokens, token_ids, offsets = _tokenize(texts)
    symbols, counts = vocabulary.look_up(distinct_tokens)
    assumed_counts = np.where(counts > 0, counts, vocabulary.unseen[symbols])
    score = arrays.segment_sums(
        np.log10(assumed_counts / vocabulary.totals[symbols])[token_ids], offsets
    )
    for chunk in arrays.chunk_by_size(
        np.diff(offsets), _EVIDENCE_BYTES // emission[:, 0].nbytes
    ):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        evidence = emission.take(
            symbols[token_ids[chunk_offsets[0] : chunk_offsets[-1]]], axis=1
        )
        score[chunk] += chain.log_likelihoods(
            evidence, chunk_offsets - chunk_offsets[0]
        ) / math.log(10)

    is_unlisted = (counts == 0)[token_ids]
    unlisted_offsets = arrays.lengths_to_offsets(is_unlisted)[offsets]
    unlisted = arrays.to_struct_array(
        word=distinct_tokens, assumed=assumed_counts
    ).take(token_ids[is_unlisted])
    return arrays.to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets) - np.diff(unlisted_offsets),
        add_one=arrays.segment_sums(np.log10(counts + 1)[token_ids], offsets),
        score=score,
        unlisted=arrays.to_list_array(unlisted, unlisted_offsets),
    )


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
