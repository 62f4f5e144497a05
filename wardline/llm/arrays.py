"""NumPy and Arrow helpers for processing batches of texts within a task.

A ragged array is stored as flat values and ``offsets``: segment i is
``values[offsets[i]:offsets[i+1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((*values.shape[:-1], len(non_empty)), dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``chunk_bytes`` bytes to bound task memory."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 64, chunk_bytes)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as a ragged array of bytes, without copying the data."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(
        strings.buffers()[1], np.int64, len(strings) + 1, 8 * strings.offset
    )
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into a ragged array of code points."""
    utf32_bytes = str(to_byte_buffer(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each segment's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a ragged array of non-empty words."""
    words, offsets = flatten_list_array(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def segment_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each segment in a ragged array of bytes or code points."""
    packed = concat_ranges(1, np.diff(offsets)).view(np.uint64) << 32
    packed |= values
    return segment_sums(mix64(packed), offsets)


def base_powers(count: int, base: int = _HASH_BASE) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, as used by :class:`SpanHashes`."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class SpanHashes:
    """Polynomial rolling hash that hashes any span of a sequence in constant time.

    Equal spans have equal hashes regardless of position, and the hash of ``a`` followed by ``b`` is
    ``hash(a) + base_powers[len(a)] * hash(b)``.
    """

    def __init__(self, values: np.ndarray):
        terms = mix64(values.astype(np.uint64) + 1)
        terms *= base_powers(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = base_powers(len(values) + 1, _INVERSE_HASH_BASE)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of each segment.

    A segment shorter than ``width`` produces one window, and an empty segment produces none.
    """
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, width)
    window_counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    hashes = SpanHashes(values)(starts, starts + np.repeat(widths, window_counts))
    return mix64(hashes), lengths_to_offsets(window_counts)


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment of a ragged array in place."""
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
