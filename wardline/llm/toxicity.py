"""Toxic span tagging and document scoring from conditional random field (CRF) marginals.

The CRF is trained on word-level labels. These come from annotated spans or, when only document
labels are available, from cue words: words and stems that are far more frequent in toxic documents
than in clean ones. Cue words in toxic documents are labelled toxic, and all other words clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wardline.llm import arrays, corpus
from wardline.llm.crf import Crf, fit_crf
from wardline.llm.sampling import SampleLimits, sample_per_label
from wardline.llm.words import FeatureConfig, WordBatch, is_in_lexicon

_RESULT_SCHEMA = (
    "score double, predicted int, toxic_words double, "
    "spans array<struct<start: int, end: int, probability: double>>"
)
_FEATURES = FeatureConfig(affix_lengths=(3, 4, 5, 6, 7), bits=20)
_CHUNK_BYTES = 1024 * 1024
_BATCH_BYTES = 128 * 1024

_CUE_STEM_LENGTHS = (4, 5, 6, 7, None)
_CUE_MIN_RATIO = 12
_CUE_MIN_DOCUMENTS = 2
_CUE_MIN_EVIDENCE = 9.0

# Under the prior, about one toxic word is enough to classify a text as toxic.
_PRIOR_SCALE = np.array([-4.0, 6.0, 0.0])
_PRIOR_STRENGTH = 0.2
_SHORT_TEXT_WORDS = 200


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF and the logistic weights (``scale``) that map its marginals to a document score."""

    crf: Crf
    scale: np.ndarray

    def column(self, text_column: str = "text") -> Column:
        """Return the :func:`score_toxicity` results for a text column as a struct column."""
        broadcast_tagger = SparkSession.active().sparkContext.broadcast(self)
        tag_udf = corpus.make_text_udf(
            lambda texts: broadcast_tagger.value.tag(texts),
            _RESULT_SCHEMA,
            _CHUNK_BYTES,
        )
        return tag_udf(corpus.clean_text_column(text_column))

    def tag(self, texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        toxic_probs = self.crf.marginals(words)[1]
        score = _sigmoid(
            _compute_document_features(words, toxic_probs) @ self.scale
        ).round(9) * (words.counts > 0)

        is_toxic = toxic_probs >= 0.5
        run_offsets = words.runs(is_toxic)
        toxic_runs = np.flatnonzero(is_toxic[run_offsets[:-1]])
        spans = arrays.to_struct_array(
            start=words.starts[run_offsets[toxic_runs]],
            end=words.ends[run_offsets[toxic_runs + 1] - 1],
            probability=(
                arrays.segment_sums(toxic_probs, run_offsets) / np.diff(run_offsets)
            )[toxic_runs].round(9),
        )
        return arrays.to_struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            toxic_words=arrays.segment_sums(toxic_probs, words.offsets).round(6),
            spans=arrays.to_list_array(
                spans, np.searchsorted(run_offsets[toxic_runs], words.offsets)
            ),
        )


def fit_toxicity_tagger(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=2500, chars=5_000_000),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    spans_column: str | None = None,
) -> ToxicityTagger:
    """Train a tagger on a sample of the labelled documents, capped per class by ``limits``.

    ``labels`` holds the id and a label, 1 for toxic or 0 for clean; rows with a null id or any
    other label are ignored. If ``spans_column`` is given, its ``start`` and ``end`` offsets supply
    the word labels instead of cue words. If no word is labelled toxic, the tagger flags nothing.
    """
    span_columns = [corpus.column(spans_column).alias("spans")] if spans_column else []
    valid_labels = labels.select(
        corpus.column(id_column).alias("id"),
        corpus.column(label_column).try_cast("int").alias("label"),
        *span_columns,
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    all_texts = corpus.select_id_and_text(documents, id_column, text_column).select(
        "id", "text"
    )
    sample = sample_per_label(valid_labels, limits, all_texts)

    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    chunks = list(arrays.chunk_texts(texts, _BATCH_BYTES))
    batches = [WordBatch.of(texts[chunk]) for chunk in chunks]
    if not is_toxic.any():
        return _create_untrained_tagger()
    if spans_column:
        tags = [
            _overlaps_spans(words, sample["spans"][chunk])
            for words, chunk in zip(batches, chunks)
        ]
    else:
        tags = _find_cue_words(batches, is_toxic)
    if not any(batch_tags.any() for batch_tags in tags):
        return _create_untrained_tagger()
    examples = [
        (words, batch_tags.astype(np.int8)) for words, batch_tags in zip(batches, tags)
    ]
    crf = fit_crf(examples, _FEATURES, 2, epochs=2, rate=0.5)
    features = np.concatenate(
        [
            _compute_document_features(words, crf.marginals(words)[1])
            for words in batches
        ]
    )
    return ToxicityTagger(crf, _fit_calibration(features, is_toxic))


def score_toxicity(
    documents: DataFrame,
    tagger: ToxicityTagger,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document and tag its toxic spans, without a shuffle.

    Returns the id; ``score``, from 0 to 1; ``predicted``, 1 if the score is at least 0.5;
    ``toxic_words``, the expected number of toxic words; and the toxic ``spans``, as zero-based,
    end-exclusive code point offsets, each with its mean probability.

    Null texts and texts without words score 0. Long texts are not truncated. Rows are scored
    independently, so null ids and duplicates pass through. Empty input gives an empty result, and
    other columns are ignored.
    """
    return corpus.select_result_fields(documents, id_column, tagger.column(text_column))


def drop_toxic(
    documents: DataFrame, tagger: ToxicityTagger, *, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return documents.filter(tagger.column(text_column)["predicted"] == 0)


def _create_untrained_tagger() -> ToxicityTagger:
    crf = Crf.untrained(FeatureConfig(affix_lengths=(), bits=1), 2)
    crf.bias[1] = -30.0
    return ToxicityTagger(crf, _PRIOR_SCALE)


def _overlaps_spans(words: WordBatch, spans: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the words that overlap an annotated span in their text."""
    overlaps = np.zeros(len(words.kinds), bool)
    for lo, hi, text_spans in zip(words.offsets, words.offsets[1:], spans.to_pylist()):
        starts = words.starts[lo:hi]
        ends = words.ends[lo:hi]
        for span in filter(None, text_spans or []):
            overlaps[lo:hi] |= (starts < (span["end"] or 0)) & (
                ends > (span["start"] or 0)
            )
    return overlaps


def _find_cue_words(
    batches: Sequence[WordBatch], is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return one mask per batch marking the cue words in toxic texts."""
    counts = np.concatenate([words.counts for words in batches])
    in_toxic_doc = np.repeat(is_toxic, counts)
    is_counted = _is_first_in_context(batches, in_toxic_doc)
    toxic_mask = is_counted & in_toxic_doc
    clean_mask = is_counted & ~in_toxic_doc
    toxic_doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[
        toxic_mask
    ]

    is_cue = np.zeros(len(in_toxic_doc), bool)
    for stem_length in _CUE_STEM_LENGTHS:
        stems = np.concatenate(
            [words.kind_hashes(stem_length)[words.kinds] for words in batches]
        )
        cue_stems = _find_toxic_stems(
            stems[toxic_mask], toxic_doc_indices, np.sort(stems[clean_mask])
        )
        is_cue[in_toxic_doc] |= is_in_lexicon(stems[in_toxic_doc], cue_stems)
    return np.split(is_cue, np.cumsum([len(words.kinds) for words in batches])[:-1])


def _is_first_in_context(
    batches: Sequence[WordBatch], in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Return a mask of the first occurrence of each (previous, word, next) trigram per class.

    Only these words are counted, so duplicate documents and shared passages add no evidence.
    """
    hashes = (words.kind_hashes()[words.kinds] for words in batches)
    trigram_hashes = np.concatenate(
        [arrays.mix64(arrays.mix64(np.roll(h, 1)) + h) + np.roll(h, -1) for h in hashes]
    )
    is_first = np.zeros(len(trigram_hashes), bool)
    for indices in map(np.flatnonzero, (in_toxic_doc, ~in_toxic_doc)):
        is_first[indices[np.unique(trigram_hashes[indices], return_index=True)[1]]] = (
            True
        )
    return is_first


def _find_toxic_stems(
    toxic: np.ndarray, toxic_doc_indices: np.ndarray, clean: np.ndarray
) -> np.ndarray:
    """Return the stems that are significantly overrepresented in ``toxic`` relative to ``clean``.

    Both are arrays of stem hashes, and ``clean`` must be sorted.
    """
    base_rate = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    stems, toxic_counts = np.unique(toxic, return_counts=True)
    clean_counts = np.searchsorted(clean, stems, "right") - np.searchsorted(
        clean, stems
    )
    is_overrepresented = toxic_counts / base_rate >= _CUE_MIN_RATIO * (
        clean_counts + 0.5
    ) / (1 - base_rate)
    is_significant = (
        _log_likelihood_ratio(toxic_counts, clean_counts, base_rate)
        >= _CUE_MIN_EVIDENCE
    )
    is_candidate = is_in_lexicon(toxic, stems[is_overrepresented & is_significant])
    stem_doc_pairs = np.unique(
        np.rec.fromarrays(
            [toxic[is_candidate], toxic_doc_indices[is_candidate]], names="stem, text"
        )
    )
    stems, doc_counts = np.unique(stem_doc_pairs["stem"], return_counts=True)
    return stems[doc_counts >= _CUE_MIN_DOCUMENTS]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the binomial log-likelihood ratio of each stem's toxic rate against ``base_rate``."""
    rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
    )
    return toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _compute_document_features(words: WordBatch, toxic_probs: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, log1p(expected toxic words) and log1p(scaled length)."""
    expected = arrays.segment_sums(toxic_probs, words.offsets)
    length = words.counts / _SHORT_TEXT_WORDS
    return np.column_stack(
        [np.ones(len(expected)), np.log1p(expected), np.log1p(length)]
    )


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, L2-regularized towards ``_PRIOR_SCALE``."""
    weights = _PRIOR_SCALE.copy()
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - is_toxic) + _PRIOR_STRENGTH * (
            weights - _PRIOR_SCALE
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
