"""Word segmentation and hashed word features for sequence taggers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from wardline.llm import arrays

# All Unicode letters are in the first four planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. A word is a lowercased run of letters and combining marks.

    ``offsets`` delimits the words of each text. ``starts`` and ``ends`` hold each word's code point
    offsets within its text. ``kinds`` holds each word's index into the batch vocabulary of distinct
    words, which is stored as the ragged array ``letters`` and ``letter_offsets``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        code_points, text_offsets = arrays.to_code_points(texts)
        lower_case, is_letter = _build_letter_tables()
        normalized = np.insert(
            lower_case.take(code_points, mode="clip"), text_offsets, 0
        )
        text_offsets = text_offsets + np.arange(len(text_offsets))
        in_word = normalized > 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]

        words = arrays.to_binary_array(
            normalized[in_word], arrays.lengths_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        data, byte_offsets = arrays.to_byte_buffer(encoded.dictionary)
        letters = data.view(np.uint32)
        letter_offsets = byte_offsets // 4
        vocab_ids = encoded.indices.to_numpy()
        is_word = arrays.segment_sums(is_letter[letters], letter_offsets) > 0
        if not is_word.all():
            starts, ends, vocab_ids = (
                values[is_word[vocab_ids]] for values in (starts, ends, vocab_ids)
            )

        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        starts, ends = (
            (values - text_starts).astype(np.int32) for values in (starts, ends)
        )
        return cls(offsets, starts, ends, vocab_ids, letters, letter_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def n_kinds(self) -> int:
        return len(self.letter_offsets) - 1

    def kind_hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each distinct word, or only its prefix. Hashes are stable across batches."""
        if prefix_length is None:
            return arrays.segment_hashes(self.letters, self.letter_offsets)
        lengths = np.minimum(np.diff(self.letter_offsets), prefix_length)
        prefixes = self.letters[arrays.concat_ranges(self.letter_offsets[:-1], lengths)]
        return arrays.segment_hashes(prefixes, arrays.lengths_to_offsets(lengths))

    def runs(self, labels: np.ndarray) -> np.ndarray:
        """Return the offsets of runs of words with the same label, split at text boundaries."""
        is_run_start = np.append(arrays.run_start_mask(labels), True)
        is_run_start[self.offsets] = True
        return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class FeatureConfig:
    """The word features to extract and hash into ``2 ** bits`` columns.

    The whole word is always a feature. Each of the ``lexicons`` is a sorted array of
    :meth:`WordBatch.kind_hashes` values and adds a membership feature.
    """

    affix_lengths: tuple[int, ...]
    gram_lengths: tuple[int, ...] = ()
    lexicons: tuple[np.ndarray, ...] = ()
    bits: int = 18

    def of(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and hashed column for each feature of each distinct word."""
        vocab_ids, columns = [], []
        for template_id, (matching_ids, hashes) in enumerate(self._templates(words), 1):
            vocab_ids.append(matching_ids)
            columns.append(
                (arrays.mix64(hashes + template_id) >> 64 - self.bits).view(np.int64)
            )
        return np.concatenate(vocab_ids), np.concatenate(columns)

    def _templates(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = words.letter_offsets[:-1]
        ends = words.letter_offsets[1:]
        lengths = ends - starts
        word_hashes = words.kind_hashes()
        span_hashes = arrays.SpanHashes(words.letters)
        yield np.arange(words.n_kinds), word_hashes
        for length in self.affix_lengths:
            matching_ids = np.flatnonzero(lengths >= length)
            yield matching_ids, span_hashes(
                starts[matching_ids], starts[matching_ids] + length
            )
            yield matching_ids, span_hashes(
                ends[matching_ids] - length, ends[matching_ids]
            )
        for length in self.gram_lengths:
            ngram_counts = np.maximum(lengths - length + 1, 0)
            ngram_starts = arrays.concat_ranges(starts, ngram_counts)
            yield arrays.segment_ids(ngram_counts), span_hashes(
                ngram_starts, ngram_starts + length
            )
        if self.lexicons:
            order = np.argsort(word_hashes)
            for lexicon in self.lexicons:
                matching_ids = order[is_in_lexicon(word_hashes[order], lexicon)]
                yield matching_ids, np.zeros(len(matching_ids), np.uint64)


def is_in_lexicon(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes present in ``lexicon``, which must be sorted."""
    if not len(lexicon):
        return np.zeros(len(hashes), bool)
    return lexicon.take(np.searchsorted(lexicon, hashes), mode="clip") == hashes


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables indexed by code point.

    The lowercase table holds 0 for anything other than a letter or combining mark.
    """
    lower_case = np.zeros(_CODE_POINTS, np.uint32)
    is_letter = np.zeros(_CODE_POINTS, bool)
    for code_point in range(_CODE_POINTS):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lower_case[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lower_case, is_letter
