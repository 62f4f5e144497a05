"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number, so repeats count, and placed on a hash ring. The
k-mers that follow each of several evenly spaced points on the ring are the smallest under one
random permutation. They are sorted by position in the text, and the resulting tuple is hashed. Two
texts match on a tuple only if they contain its k-mers in the same order.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-Sensitive Hashing for the Edit Distance",
Bioinformatics 2019.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import arrays, corpus

_CHUNK_BYTES = 48 * 1024
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_TUPLE_BYTES = 4


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprint scheme of ``tuples`` hashes, each of ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 6
    tuple_size: int = 2
    tuples: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k-mers, tuples and fingerprints cannot be empty")

    def column(self, text_column: str = "text") -> Column:
        """Return the binary fingerprint of each full text. See :func:`fingerprint_documents`."""

        def fingerprint(texts: pa.Array) -> pa.Array:
            return arrays.matrix_to_binary_array(self.signatures(texts))

        fingerprint_udf = corpus.make_text_udf(fingerprint, "binary", _CHUNK_BYTES)
        return fingerprint_udf(corpus.clean_text_column(text_column))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching tuples in two fingerprints, or null if either is null."""
        n_matches = F.lit(0)
        for position in range(1, self.tuples * _TUPLE_BYTES, _TUPLE_BYTES):
            left_hash, right_hash = (
                F.substring(side, position, _TUPLE_BYTES) for side in (left, right)
            )
            n_matches += (left_hash == right_hash).cast("int")
        return n_matches / self.tuples

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute the signature matrix, with one row of tuple hashes per text."""
        kmers, offsets = arrays.window_hashes(*arrays.to_code_points(texts), self.k)
        counts = np.diff(offsets)
        hash_ring = _hash_kmer_occurrences(kmers, offsets)
        arrays.sort_segments(hash_ring, offsets)

        bucket_ids = ((hash_ring >> 32) * self.tuples >> 32).view(np.int64)
        bucket_ids += np.repeat(np.arange(len(counts)) * self.tuples, counts)
        bucket_sizes = np.bincount(
            bucket_ids, minlength=len(counts) * self.tuples
        ).reshape(-1, self.tuples)
        non_empty = counts > 0
        ranks = (bucket_sizes.cumsum(axis=1) - bucket_sizes)[
            non_empty, :, None
        ] + np.arange(self.tuple_size)
        min_hashes = hash_ring[
            offsets[:-1][non_empty, None, None] + ranks % counts[non_empty, None, None]
        ]

        in_text_order = (
            np.sort(min_hashes << 32 | min_hashes >> 32, axis=2) & ~_HIGH_32_BITS_MASK
        )
        tuple_hashes = np.zeros(min_hashes.shape[:2], np.uint64)
        for index in range(self.tuple_size):
            tuple_hashes = arrays.mix64(tuple_hashes + in_text_order[:, :, index])
        signatures = np.zeros((len(counts), self.tuples), "<u4")
        signatures[non_empty] = tuple_hashes
        return signatures


def fingerprint_documents(
    documents: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID and ``fingerprint`` of each document, without a shuffle.

    Equal texts have equal fingerprints. A null or empty text has an all-zero fingerprint, a text
    shorter than ``k`` is a single k-mer, and long texts are not truncated. Hash ties are broken in
    favour of the earlier k-mer. Rows are hashed independently, so null IDs and duplicate rows pass
    through. An empty table gives an empty result, and other columns are ignored.
    """
    fingerprint = scheme.column(text_column).alias("fingerprint")
    return documents.select(corpus.column(id_column), fingerprint)


def _hash_kmer_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its occurrence number.

    Each result packs the hash into the high 32 bits and the k-mer's position into the low 32 bits.
    """
    packed = kmers & _HIGH_32_BITS_MASK | arrays.concat_ranges(
        0, np.diff(offsets)
    ).view(np.uint64)
    arrays.sort_segments(packed, offsets)
    kmers = packed & _HIGH_32_BITS_MASK
    is_first = np.append(arrays.run_start_mask(kmers), True)
    is_first[offsets] = True
    occurrences = np.arange(len(kmers), dtype=np.uint64)
    occurrences -= np.maximum.accumulate(occurrences * is_first[:-1])
    return (
        arrays.mix64(kmers | occurrences) & _HIGH_32_BITS_MASK
        | packed & ~_HIGH_32_BITS_MASK
    )
