"""Vectorised Viterbi segmentation of words into the pieces of a SentencePiece model.

For a unigram model, the best path has the highest sum of piece scores. A BPE model's scores only
rank its merges, but its encoding is the unique path on which every pair of adjacent pieces is also
the encoding of their concatenated text. Allowing only those transitions makes the same recurrence
reproduce BPE merging exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa

from wardline.llm import arrays

_CACHE_BITS = 21
_LONG_WORD_THRESHOLD = 256
_MIN_BATCH_SIZE = 16


class PieceLattice:
    """Segments words into pieces. ``none``, the highest id plus one, is the sentinel for no piece."""

    def __init__(
        self, vocab: Mapping[str, int], scores: np.ndarray, unk_id: int, is_bpe: bool
    ):
        self.unknown, self.none = unk_id, len(scores)
        ids = np.array(list(vocab.values()))
        code_points, offsets = arrays.to_code_points(pa.array(list(vocab)))
        lengths = np.diff(offsets)
        self._longest = int(lengths.max())
        self._lengths = np.ones(self.none + 1, np.int64)
        self._lengths[ids] = lengths
        self._scores = np.append(scores * (not is_bpe), -np.inf).astype(np.float32)
        self._scores[unk_id] = self._scores[ids].min() - 10

        # Index every prefix of every piece, so a lookup also shows if a longer match is possible.
        prefix_hashes = arrays.SpanHashes(code_points)(
            np.repeat(offsets[:-1], lengths), np.arange(1, len(code_points) + 1)
        )
        self._hashes = np.zeros(self.none + 1, np.uint64)
        self._hashes[ids] = prefix_hashes[offsets[1:] - 1]
        self._keys = np.unique(prefix_hashes)
        self._key_ids = np.full(
            len(self._keys), self.none, np.min_scalar_type(self.none)
        )
        self._key_ids[np.searchsorted(self._keys, self._hashes[ids])] = ids
        self._merges = _MergeConstraints(self, vocab, scores) if is_bpe else None

    def best_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each code point of a ragged word list, or ``none``."""
        lattice, furthest_ends = self._lattice(code_points, offsets)
        # Paths are independent across a boundary that no piece spans, so split long words there.
        stops = (
            np.flatnonzero(
                np.maximum.accumulate(furthest_ends) == np.arange(len(code_points))
            )
            + 1
        )
        lengths = np.diff(stops, prepend=0)
        best_ids = np.full(len(code_points), self.none, np.int32)
        for length in np.unique(lengths).tolist():
            starts = stops[lengths == length] - length
            if length > _LONG_WORD_THRESHOLD and len(starts) < _MIN_BATCH_SIZE:
                word_backpointers = (
                    self._viterbi_alone(lattice[start : start + length])
                    for start in starts
                )
                backpointers = np.column_stack(list(word_backpointers))
            else:
                backpointers = self._viterbi(lattice, starts, length)
            words = np.arange(len(starts))
            ends = np.full(len(starts), length)
            while len(words):
                pieces = best_ids[starts[words] + ends - 1] = backpointers[ends, words]
                ends = ends - self._lengths[pieces]
                words, ends = words[ends > 0], ends[ends > 0]
        return best_ids

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece formed by concatenating each left and right piece, or ``none``."""
        shifts = arrays.base_powers(self._longest + 1)[self._lengths[left]]
        return self._probe(self._hashes[left] + shifts * self._hashes[right])[1]

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash is a piece prefix, and its exact-match piece id or ``none``."""
        indices = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        is_prefix = self._keys[indices] == hashes
        return is_prefix, np.where(is_prefix, self._key_ids[indices], self.none)

    def _lattice(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at each position, longest first, and each start's furthest end."""
        hashes = arrays.SpanHashes(code_points)
        lattice = np.full(
            (len(code_points), self._longest), self.none, self._key_ids.dtype
        )
        starts = np.arange(len(code_points))
        furthest_ends = np.arange(len(code_points))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        for length in range(1, self._longest + 1):
            starts = starts[starts + length <= word_ends[starts]]
            is_prefix, pieces = self._probe(hashes(starts, starts + length))
            lattice[starts + length - 1, -length] = pieces
            match_starts = starts[pieces != self.none]
            furthest_ends[match_starts] = match_starts + length - 1
            starts = starts[is_prefix]
        lattice[lattice[:, -1] == self.none, -1] = self.unknown
        return lattice, furthest_ends

    def _viterbi(
        self, lattice: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return backpointers for equal-length words: the last piece of the best path to each end."""
        words = np.arange(len(starts))
        best_scores = np.zeros((length + 1, len(starts)), np.float32)
        backpointers = np.full(best_scores.shape, self.unknown, lattice.dtype)
        for end in range(1, length + 1):
            window_start = max(end - self._longest, 0)
            pieces = lattice[starts + (end - 1), window_start - end :]
            path_scores = best_scores[window_start:end].T + self._scores[pieces]
            if self._merges:
                word, offset = np.nonzero(pieces != self.none)
                forbidden = self._merges.bars(
                    backpointers[window_start + offset, word], pieces[word, offset]
                )
                path_scores[word[forbidden], offset[forbidden]] = -np.inf
            best_indices = path_scores.argmax(axis=1)
            best_scores[end], backpointers[end] = (
                path_scores[words, best_indices],
                pieces[words, best_indices],
            )
        return backpointers

    def _viterbi_alone(self, lattice: np.ndarray) -> np.ndarray:
        """Run scalar Viterbi on a single very long word, where vectorising gains nothing."""

        @cache
        def is_forbidden(left: int, right: int) -> bool:
            return bool(
                self._merges
                and self._merges.bars(np.array([left]), np.array([right]))[0]
            )

        scores = list(self._scores)
        best_scores = [np.float32(0)]
        backpointers = [self.unknown]
        for pieces in map(np.ndarray.tolist, lattice):
            best_score = np.float32(-np.inf)
            best_piece = self.unknown
            for offset, piece in enumerate(pieces, -self._longest):
                if piece != self.none and not is_forbidden(backpointers[offset], piece):
                    if (path_score := best_scores[offset] + scores[piece]) > best_score:
                        best_score, best_piece = path_score, piece
            best_scores.append(best_score)
            backpointers.append(best_piece)
        return np.array(backpointers)


class _MergeConstraints:
    """Identifies pairs of pieces that are never adjacent in a BPE encoding.

    Stores the merges that build each piece from its characters: their scores, and the first and
    last symbol before each merge. To check a pair, the merges of both pieces are replayed together
    until a merge across their boundary would take priority.
    """

    def __init__(
        self, lattice: PieceLattice, vocab: Mapping[str, int], scores: np.ndarray
    ):
        self._lattice = lattice
        self._scores = np.append(scores, -np.inf).astype(np.float32)
        shape = lattice.none, max(map(len, vocab))
        self._steps = np.full(shape, -np.inf, np.float32)
        self._firsts, self._lasts = np.full((2, *shape), lattice.unknown, np.int32)
        self._is_built = np.ones(lattice.none, bool)
        self._memo = np.full(2**_CACHE_BITS, -1, np.int64)

        score_by_text = dict(zip(vocab, scores[list(vocab.values())].tolist()))
        for text, piece_id in vocab.items():
            symbols = list(text)
            for step in range(len(text)):
                self._firsts[piece_id, step] = vocab[symbols[0]]
                self._lasts[piece_id, step] = vocab[symbols[-1]]
                merge_scores = [
                    score_by_text.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                if (score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._steps[piece_id, step], index = score, merge_scores.index(score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._is_built[piece_id] = len(symbols) == 1

    def bars(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left-to-right transition is forbidden. Recent results are cached."""
        pair_keys = left.astype(np.int64) * self._lattice.none + right
        slots = pair_keys * 0x5851F42D4C957F2D >> 64 - _CACHE_BITS
        entries = self._memo[slots]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            missing_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            forbidden = self._replay(*np.divmod(missing_keys, self._lattice.none))
            entries[is_miss] = self._memo[slots[is_miss]] = (
                missing_keys << 1 | forbidden
            )[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        forbidden = ~self._is_built[right]
        pair_indices = np.flatnonzero(
            (left != self._lattice.unknown) & (right != self._lattice.unknown)
        )
        left, right = (
            side[pair_indices] * self._steps.shape[1] for side in (left, right)
        )
        while len(pair_indices):
            boundary_pieces = self._lattice.joined(
                self._lasts.take(left), self._firsts.take(right)
            )
            left_scores = self._steps.take(left)
            right_scores = self._steps.take(right)
            boundary_scores = self._scores[boundary_pieces]
            # On tied scores, the leftmost merge is applied first.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            forbidden[pair_indices[crosses_boundary]] = True
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left, right = left + (left_scores >= right_scores), right + (
                left_scores < right_scores
            )
            pair_indices, left, right = (
                pair_indices[is_active],
                left[is_active],
                right[is_active],
            )
        return forbidden
