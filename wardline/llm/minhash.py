"""Shingle sets, b-bit MinHash signatures and multi-index hashing keys.

A signature has 128 symbols, each 8 bits of one MinHash value. Two sets with Jaccard similarity J
differ in a symbol with probability (1 - J) * 255/256. The signature is split into 16 chunks of 8
symbols. If two signatures differ in at most ``GUARANTEED_DISTANCE`` symbols, then by the pigeonhole
principle some chunk contains at most one mismatch. Each chunk is therefore indexed once per
possible mismatch position, so every such pair shares a key.

More distant pairs usually share a key too, unless their mismatches are spread evenly across chunks.
The probability of sharing no key is 1.3e-5 for J = 0.8 and 2e-12 for J = 0.9.

See Li and König, "b-Bit Minwise Hashing", WWW 2010, and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing", CVPR 2012.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm import arrays

NUM_CHUNKS = 16
SYMBOLS_PER_CHUNK = 8
SIGNATURE_LENGTH = NUM_CHUNKS * SYMBOLS_PER_CHUNK
GUARANTEED_DISTANCE = 2 * NUM_CHUNKS - 1

_MULTIPLIERS = (
    arrays.mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of each text, as a ragged array of sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build a shingle set for each text after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
        word_hashes = arrays.segment_hashes(*arrays.to_byte_buffer(words))
        hashes, offsets = arrays.window_hashes(word_hashes, word_offsets, shingle_words)
        arrays.sort_segments(hashes, offsets)
        is_first = np.append(arrays.run_start_mask(hashes), False)
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set."""
        serialised_sets = arrays.to_binary_array(self.hashes, self.offsets).to_pylist()
        return pa.array(
            [hashlib.blake2b(s, digest_size=16).digest() for s in serialised_sets],
            pa.binary(),
        )

    def signatures(self) -> np.ndarray:
        """Compute the MinHash signatures, one row per set."""
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        values = self.hashes.astype(np.uint32) | 1
        min_hashes = np.zeros((SIGNATURE_LENGTH, len(is_nonempty)), np.uint64)
        permuted = np.empty_like(values)
        for symbol, multiplier in enumerate(_MULTIPLIERS):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[symbol, is_nonempty] = np.minimum.reduceat(permuted, starts)
        return arrays.mix64(min_hashes).T.astype(np.uint8, order="C")

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

        Multiplies membership matrices restricted to shingles found in at least two sets, so the
        result is not valid for a set paired with itself.
        """
        order = np.argsort(self.hashes)
        is_first = arrays.run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        set_ids = arrays.segment_ids(self.sizes)[order[is_shared]]
        shingle_ids = np.cumsum(is_first[is_shared]) - 1
        n_shingles = int(shingle_ids.max(initial=-1)) + 1

        sizes = np.zeros((len(left), len(right)), np.int64)
        block_size = max(_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, n_shingles, block_size):
            block = slice(*np.searchsorted(shingle_ids, [start, start + block_size]))
            membership = np.zeros(
                (len(self.sizes), min(block_size, n_shingles - start)), np.float32
            )
            membership[set_ids[block], shingle_ids[block] - start] = 1
            sizes += (membership[left] @ membership[right].T).astype(np.int64)
        return sizes


def compute_index_keys(signatures: np.ndarray) -> np.ndarray:
    """Build a key per (chunk, mismatch position) pair from its index and the other 7 symbols."""
    chunks = signatures.reshape(-1, NUM_CHUNKS, SYMBOLS_PER_CHUNK)
    other_positions = [
        np.delete(np.arange(SYMBOLS_PER_CHUNK), position)
        for position in range(SYMBOLS_PER_CHUNK)
    ]
    keys = np.empty((len(chunks), NUM_CHUNKS, SYMBOLS_PER_CHUNK, 8), np.uint8)
    keys[..., :-1] = chunks[:, :, np.array(other_positions)]
    keys[..., -1] = np.arange(SIGNATURE_LENGTH).reshape(NUM_CHUNKS, SYMBOLS_PER_CHUNK)
    return keys.view("<i8").reshape(-1, SIGNATURE_LENGTH)


def hamming_distances(
    left: np.ndarray, right: np.ndarray, bucket_key: int | None = None
) -> np.ndarray:
    """Compute pairwise Hamming distances, in symbols, between the left and right signatures.

    If all signatures share an index key, it can be passed as ``bucket_key``. Pairs that also share
    an earlier key then get the maximum distance, so that only one bucket reports each pair.
    """
    distances = np.empty((len(left), len(right)), np.uint8)
    block_size = max(_MATRIX_CELLS // max(right.size, 1), 1)
    for start in range(0, len(left), block_size):
        is_mismatch = left[start : start + block_size, None, :] != right
        chunk_mismatches = np.bitwise_count(is_mismatch.view(np.uint64))
        block_distances = chunk_mismatches.sum(
            axis=2, dtype=np.uint8, out=distances[start : start + block_size]
        )
        if bucket_key is not None:
            chunk, position = divmod(bucket_key >> 56, SYMBOLS_PER_CHUNK)
            block_distances[(chunk_mismatches[:, :, :chunk] <= 1).any(axis=2)] = (
                SIGNATURE_LENGTH
            )
            if position:
                block_distances[chunk_mismatches[:, :, chunk] == 0] = SIGNATURE_LENGTH
    return distances


def distance_threshold(similarity: float, max_false_negative_rate: float = 1e-6) -> int:
    """Return the Hamming distance threshold for a Jaccard similarity.

    Sets with this similarity exceed it with probability at most ``max_false_negative_rate``.
    """
    p_mismatch = _symbol_mismatch_probability(similarity)
    tail_probability = 0.0
    for distance in range(SIGNATURE_LENGTH, 0, -1):
        n_combinations = math.comb(SIGNATURE_LENGTH, distance)
        tail_probability += (
            n_combinations
            * p_mismatch**distance
            * (1 - p_mismatch) ** (SIGNATURE_LENGTH - distance)
        )
        if tail_probability > max_false_negative_rate:
            return distance
    return 0


def miss_probability(similarity: float) -> float:
    """Return the probability that two sets with this Jaccard similarity share no index key."""
    p_mismatch = _symbol_mismatch_probability(similarity)
    p_others_match = (1 - p_mismatch) ** (SYMBOLS_PER_CHUNK - 1)
    return (
        1 - p_others_match * (1 - p_mismatch + SYMBOLS_PER_CHUNK * p_mismatch)
    ) ** NUM_CHUNKS


def _symbol_mismatch_probability(similarity: float) -> float:
    return (1 - similarity) * 255 / 256
