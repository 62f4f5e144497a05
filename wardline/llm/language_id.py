"""Word- and document-level language identification with support for code-switched text.

A conditional random field (CRF) tags each word using affix, character n-gram and lexicon features,
and learns the transition weights between languages. Document labels are derived from the word tags.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wardline.llm import arrays, corpus
from wardline.llm.crf import Crf, LabelledBatch, fit_crf
from wardline.llm.sampling import SampleLimits, sample_per_label
from wardline.llm.words import FeatureConfig, WordBatch

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, confidence double, n_words long, "
    "spans array<struct<start: int, end: int, lang: string>>"
)
_CHUNK_BYTES = 1024 * 1024
_LEXICON_MIN_DOCUMENTS = 3
_MEAN_RUN_WORDS = 20
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF and its language labels, in alphabetical order."""

    languages: tuple[str, ...]
    crf: Crf

    def column(self, text_column: str = "text") -> Column:
        """Return the :func:`identify_languages` results for a text column as a struct column."""
        broadcast_tagger = SparkSession.active().sparkContext.broadcast(self)
        tag_udf = corpus.make_text_udf(
            lambda texts: broadcast_tagger.value.tag(texts),
            _RESULT_SCHEMA,
            _CHUNK_BYTES,
        )
        return tag_udf(corpus.clean_text_column(text_column))

    def tag(self, texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        marginals = self.crf.marginals(words)
        label_names = pa.array([*self.languages, UNDETERMINED])
        language_shares = arrays.segment_sums(marginals, words.offsets) / np.maximum(
            words.counts, 1
        )
        confidence_sums = arrays.segment_sums(marginals.max(axis=0), words.offsets)
        has_prediction = (words.counts > 0) & bool(self.languages)

        labels = marginals.argmax(axis=0)
        run_offsets = words.runs(labels)
        spans = arrays.to_struct_array(
            start=words.starts[run_offsets[:-1]],
            end=words.ends[run_offsets[1:] - 1],
            lang=label_names.take(labels[run_offsets[:-1]]),
        )
        return arrays.to_struct_array(
            lang_pred=label_names.take(
                np.where(
                    has_prediction, language_shares.argmax(axis=0), len(self.languages)
                )
            ),
            score=np.where(has_prediction, language_shares.max(axis=0).round(9), 0.0),
            confidence=(confidence_sums / np.maximum(words.counts, 1)).round(9)
            * has_prediction,
            n_words=words.counts,
            spans=arrays.to_list_array(
                spans, np.searchsorted(run_offsets, words.offsets)
            ),
        )


def fit_language_tagger(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(rows=500, chars=750_000),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageTagger:
    """Train a tagger on a sample of the labelled documents, capped at ``limits`` per language.

    Runs of words from the sampled texts are shuffled into code-switched sequences. The id is used
    only for sampling. If there is no labelled text, the tagger has no languages.
    """
    labelled_df = documents.select(
        corpus.column(id_column).alias("id"),
        corpus.clean_text_column(text_column).alias("text"),
        corpus.column(language_column).cast("string").alias("label"),
    )
    sample = sample_per_label(labelled_df, limits).to_pydict()
    languages = tuple(sorted(set(sample["label"])))
    texts = [
        [
            text
            for text, label in zip(sample["text"], sample["label"])
            if label == language
        ]
        for language in languages
    ]
    features = FeatureConfig((1, 2, 3, 4), (1, 2, 3), tuple(map(_build_lexicon, texts)))
    crf = fit_crf(
        _build_code_switched_batches(texts),
        features,
        max(len(languages), 1),
        epochs=1,
        rate=0.15,
    )
    return LanguageTagger(languages, crf)


def identify_languages(
    documents: DataFrame,
    tagger: LanguageTagger,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Identify the languages in each document by tagging every word, without a shuffle.

    Returns the id; ``lang_pred``, the language with the highest expected share of the words;
    ``score``, that share; ``confidence``, the mean probability of each word's predicted label;
    ``n_words``; and ``spans``, the single-language runs as zero-based, end-exclusive code point
    offsets.

    Null texts and texts without letters get ``und`` and score 0, as do all texts if the tagger has
    no languages. Long texts are not truncated. Ties are broken alphabetically by language. Rows
    are tagged independently, so null ids and duplicate rows are preserved. Empty input gives an
    empty result, and other columns are ignored.
    """
    return corpus.select_result_fields(documents, id_column, tagger.column(text_column))


def filter_by_language(
    documents: DataFrame,
    tagger: LanguageTagger,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that meet ``min_confidence`` and whose dominant language is in ``languages``.

    Rows are returned unchanged. By default, any trained language or mixture of them is accepted.
    If the tagger has no languages, only texts without words are dropped.
    """
    prediction = tagger.column(text_column)
    predicate = prediction["n_words"] > 0
    if tagger.languages:
        predicate &= prediction["confidence"] >= min_confidence
        predicate &= prediction["lang_pred"].isin(
            *(tagger.languages if languages is None else languages)
        )
    return documents.filter(predicate)


def _build_lexicon(texts: list[str]) -> np.ndarray:
    """Return sorted word hashes, dropping words of low document frequency to avoid overfitting."""
    words = WordBatch.of(pa.array(texts, pa.string()))
    doc_word_pairs = np.unique(
        arrays.segment_ids(words.counts) * words.n_kinds + words.kinds
    )
    doc_frequencies = np.bincount(
        doc_word_pairs % max(words.n_kinds, 1), minlength=words.n_kinds
    )
    return np.sort(words.kind_hashes()[doc_frequencies >= _LEXICON_MIN_DOCUMENTS])


def _build_code_switched_batches(
    texts_by_label: list[list[str]],
) -> list[LabelledBatch]:
    """Build training batches by splitting texts into random-length runs and shuffling the runs."""
    rng = np.random.default_rng(0)
    runs: list[tuple[str, int]] = []
    for label, texts in enumerate(texts_by_label):
        tokens, start = " ".join(texts).split(), 0
        while start < len(tokens):
            stop = start + int(rng.geometric(1 / _MEAN_RUN_WORDS))
            runs.append((" ".join(tokens[start:stop]), label))
            start = stop
    rng.shuffle(runs)

    batches = []
    for batch_start in range(0, len(runs), _RUNS_PER_BATCH):
        texts, labels = zip(*runs[batch_start : batch_start + _RUNS_PER_BATCH])
        words = WordBatch.of(pa.array(texts))
        sequence_offsets = np.append(
            words.offsets[:-1:_RUNS_PER_SEQUENCE], words.offsets[-1]
        )
        batches.append(
            (replace(words, offsets=sequence_offsets), np.repeat(labels, words.counts))
        )
    return batches
