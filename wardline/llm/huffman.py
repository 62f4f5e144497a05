"""Canonical length-limited Huffman codes for token ids, with vectorised encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardline.llm import arrays

MAX_CODE_BITS = 24

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length per id with package-merge. Unused ids get length 0.

    See Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes", 1990.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with at most {max_bits} bits each"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    leaf_masks, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order[:-1:2]] + weights[order[1::2]]
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedSequences:
    """Encoded sequences as two ragged arrays: their bytes and the bit offsets of their blocks."""

    content: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by ``lengths``, with codes ordered by length, then by id.

    Bytes are packed most significant bit first, and sequences are byte-aligned. The bit offset of
    every ``block_tokens``-th id is stored so that each block can be decoded independently.
    """

    lengths: np.ndarray
    block_tokens: int

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        token_counts = np.diff(offsets)
        unpadded_offsets = arrays.lengths_to_offsets(self.lengths[ids])
        byte_offsets = arrays.lengths_to_offsets(
            np.diff(unpadded_offsets[offsets]) + 7 >> 3
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], token_counts
        )

        # Sum the codes starting in each 32-bit word in 64 bits, as they may overflow into the next.
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(arrays.run_start_mask(word_indices))
        packed = np.add.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        stream = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_indices[word_starts]] = packed >> 32
        stream[word_indices[word_starts] + 1] |= packed.astype(np.uint32)

        block_counts = -(-token_counts // self.block_tokens)
        sequence_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = unpadded_offsets[
            sequence_starts + self.block_tokens * arrays.concat_ranges(0, block_counts)
        ]
        content = stream.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedSequences(
            content,
            byte_offsets,
            checkpoints - unpadded_offsets[sequence_starts],
            arrays.lengths_to_offsets(block_counts),
        )

    def decode(self, encoded: EncodedSequences, token_counts: np.ndarray) -> np.ndarray:
        """Decode sequences of the given lengths. Blocks advance in lockstep, one lookup per id."""
        block_counts = np.diff(encoded.checkpoint_offsets)
        bit_offsets = (
            np.repeat(8 * encoded.offsets[:-1], block_counts) + encoded.checkpoints
        )
        remaining = np.repeat(
            token_counts, block_counts
        ) - self.block_tokens * arrays.concat_ranges(0, block_counts)
        n_steps = min(int(token_counts.max(initial=0)), self.block_tokens)

        padded = np.append(encoded.content, np.zeros(4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        for step in range(n_steps):
            window = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            entries[step] = self._table.take(window >> 32 - self._longest, mode="clip")
            bit_offsets += entries[step] & 2**_LENGTH_BITS - 1
        return (
            entries.T[np.arange(n_steps) < remaining[:, None]] >> _LENGTH_BITS
        ).view(np.int32)

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical code order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << self._longest - self.lengths[ids].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        ids, entry_counts = self._ranked
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = (
            arrays.lengths_to_offsets(entry_counts)[:-1].view(np.uint64)
            << 64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping a ``_longest``-bit window to its first id and code length."""
        ids, entry_counts = self._ranked
        return np.repeat(
            (ids << _LENGTH_BITS | self.lengths[ids]).astype(np.uint32), entry_counts
        )
