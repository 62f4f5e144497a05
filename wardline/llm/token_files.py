"""A compact file format for the token ids of a corpus, Huffman-coded by global token frequency.

A token folder contains:

``code.bin``
    The magic bytes ``WLHC``, the number of tokens per block as a little-endian uint32, and one
    code length byte per token id; see :class:`wardline.llm.huffman.HuffmanCode`. Written last.
``documents/``
    Uncompressed Parquet files, with file names and rows sorted by document id. Each row has
    ``id``; ``start``, its global token offset; ``n_tokens``; ``bits``, the encoded token ids;
    and ``checkpoints``, the bit offset of each block within ``bits``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import arrays, corpus
from wardline.llm.huffman import EncodedSequences, HuffmanCode, compute_code_lengths
from wardline.llm.id_ranges import IdRanges
from wardline.operators.grouping import aggregate
from wardline.sources.files import Location, PathLike
from wardline.sources.scratch import delete_materialized

MAX_TOKEN_ID = 2**22 - 1

_HEADER = struct.Struct("<4sI")
_MAGIC = b"WLHC"
_CHUNK_TOKENS = 250_000
_CHUNK_BLOCKS = 8192
_TOKENS_PER_FILE = 100_000_000


def write_token_files(
    encoded_df: DataFrame,
    folder: PathLike,
    *,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> None:
    """Write rows with a numeric id and a list of token ids to a new folder.

    The input is read once, and tokens are Huffman-encoded before the shuffle. Lists may have any
    length, and a null list is treated as empty. Null document ids sort first, and rows with
    duplicate ids are all written, sorted by content. Frequency ties are broken by token id. Empty
    input produces a readable folder with no documents. Other columns are ignored.

    Raises an error if a token id is null, negative or above ``MAX_TOKEN_ID``, or if the folder
    already contains files.
    """
    spark = encoded_df.sparkSession
    target = Location(spark, folder)
    if not target.is_empty():
        raise FileExistsError(f"{target.path} already holds files")
    pack_udf = corpus.make_batch_udf(_pack_ids, "n_tokens long, packed binary")
    packed_df = encoded_df.select(
        corpus.column(id_column).alias("id"),
        pack_udf(corpus.column(ids_column)).alias("tokens"),
    )
    packed_df = corpus.stored(packed_df.select("id", "tokens.*"), "tokens")
    counts = _count_token_frequencies(packed_df)
    code = HuffmanCode(compute_code_lengths(counts, max_code_bits), block_tokens)

    num_files = max(
        corpus.get_shuffle_partitions(spark), int(counts.sum()) // _TOKENS_PER_FILE
    )
    ranges = IdRanges.of(packed_df, num_files)
    sort_columns = "id_range", "id", "n_tokens", "bits"
    window_spec = (
        "PARTITION BY id_range ORDER BY id, n_tokens, bits ROWS UNBOUNDED PRECEDING"
    )
    (
        ranges.assign(_huffman_encode(packed_df, code))
        .repartitionById(len(ranges), "id_range")
        .join(F.broadcast(_compute_file_offsets(packed_df, ranges)), "id_range")
        .selectExpr(
            "*", f"range_start + sum(n_tokens) OVER ({window_spec}) - n_tokens AS start"
        )
        .sortWithinPartitions(*sort_columns)
        .select("id", "start", "n_tokens", "checkpoints", "bits")
        .write.parquet((target / "documents").path, compression="none")
    )
    (target / "code.bin").write_bytes(
        _HEADER.pack(_MAGIC, block_tokens) + code.lengths.tobytes()
    )
    delete_materialized(packed_df)


def read_huffman_code(spark: SparkSession, folder: PathLike) -> HuffmanCode:
    content = (Location(spark, folder) / "code.bin").read_bytes()
    if not content.startswith(_MAGIC):
        raise ValueError(f"{folder} is not a token folder")
    lengths = np.frombuffer(content, np.uint8, offset=_HEADER.size)
    return HuffmanCode(lengths, _HEADER.unpack_from(content)[1])


def read_token_files(
    spark: SparkSession, folder: PathLike, id_column: str = "doc_id"
) -> DataFrame:
    """Read the id, ``start``, ``n_tokens`` and ``ids`` of each document in a token folder.

    Filters on the first three columns are pushed down, so only matching documents are decoded.
    """
    broadcast_code = spark.sparkContext.broadcast(read_huffman_code(spark, folder))

    def decode(n_tokens: pa.Array, checkpoints: pa.Array, bits: pa.Array) -> pa.Array:
        counts, decoded = n_tokens.to_numpy(), []
        for chunk in arrays.chunk_by_size(
            checkpoints.value_lengths().to_numpy(), _CHUNK_BLOCKS
        ):
            bit_offsets, checkpoint_offsets = arrays.flatten_list_array(
                checkpoints[chunk]
            )
            encoded = EncodedSequences(
                *arrays.to_byte_buffer(bits[chunk]),
                bit_offsets.to_numpy(),
                checkpoint_offsets,
            )
            decoded.append(broadcast_code.value.decode(encoded, counts[chunk]))
        return arrays.to_list_array(
            np.concatenate(decoded), arrays.lengths_to_offsets(counts)
        )

    ids = corpus.make_batch_udf(decode, "array<int>")("n_tokens", "checkpoints", "bits")
    documents_df = spark.read.parquet((Location(spark, folder) / "documents").path)
    return documents_df.select(
        F.col("id").alias(id_column), "start", "n_tokens", ids.alias("ids")
    )


def _pack_ids(lists: pa.Array) -> pa.Array:
    """Pack token ids into binary values, using 16 bits per id if all fit and 32 otherwise.

    Spark transfers binary columns much faster than array columns.
    """
    values, offsets = arrays.flatten_list_array(lists)
    ids = values.fill_null(-1).to_numpy()
    if ids.min(initial=0) < 0 or (max_id := ids.max(initial=0)) > MAX_TOKEN_ID:
        raise ValueError(f"token ids lie between 0 and {MAX_TOKEN_ID}")
    packed = arrays.to_binary_array(
        ids.astype("<u2" if max_id < 2**16 else "<u4"), offsets
    )
    return arrays.to_struct_array(n_tokens=np.diff(offsets), packed=packed)


def _unpack_ids(
    n_tokens: pa.Array, packed: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and row offsets for each consecutive chunk of rows."""
    counts = n_tokens.to_numpy()
    for chunk in arrays.chunk_by_size(counts, _CHUNK_TOKENS):
        content, byte_offsets = arrays.to_byte_buffer(packed[chunk])
        offsets = arrays.lengths_to_offsets(counts[chunk])
        u16_view = content.view("<u2")
        if len(u16_view) == offsets[-1]:
            yield u16_view.astype(np.intp), offsets
            continue
        is_u32 = np.repeat(np.diff(byte_offsets) > 2 * counts[chunk], counts[chunk])
        indices = arrays.lengths_to_offsets(1 + is_u32)[:-1]
        yield u16_view[indices] | (u16_view[indices + is_u32] * is_u32).astype(
            np.intp
        ) << 16, offsets


def _count_token_frequencies(packed_df: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id.

    Each task emits one row per distinct token id, so the result size is bounded.
    """

    def count_tokens(batches: corpus.Batches) -> corpus.Batches:
        counts = np.zeros(MAX_TOKEN_ID + 1, np.int64)
        for batch in batches:
            for ids, _ in _unpack_ids(batch["n_tokens"], batch["packed"]):
                chunk_counts = np.bincount(ids)
                counts[: len(chunk_counts)] += chunk_counts
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = corpus.map_batches(
        packed_df.select("n_tokens", "packed"), count_tokens, "token long, n long"
    )
    tokens, totals = (
        c.to_numpy()
        for c in aggregate(partial_counts_df, ["token"], n="sum(n)").toArrow()
    )
    counts = np.zeros(tokens.max(initial=0) + 1, np.int64)
    counts[tokens] = totals
    return counts


def _huffman_encode(packed_df: DataFrame, code: HuffmanCode) -> DataFrame:
    broadcast_code = packed_df.sparkSession.sparkContext.broadcast(code)

    def encode(n_tokens: pa.Array, packed: pa.Array) -> pa.Array:
        chunks = []
        for ids, offsets in _unpack_ids(n_tokens, packed):
            encoded = broadcast_code.value.encode(ids, offsets)
            checkpoints = arrays.to_list_array(
                encoded.checkpoints, encoded.checkpoint_offsets
            )
            bits = arrays.to_binary_array(encoded.content, encoded.offsets)
            chunks.append(arrays.to_struct_array(checkpoints=checkpoints, bits=bits))
        return pa.concat_arrays(chunks)

    encode_udf = corpus.make_batch_udf(encode, "checkpoints array<long>, bits binary")
    encoded_df = packed_df.withColumn("coded", encode_udf("n_tokens", "packed"))
    return encoded_df.select("id", "n_tokens", "coded.*")


def _compute_file_offsets(packed_df: DataFrame, ranges: IdRanges) -> DataFrame:
    """Return one row per output file, with the total token count of all preceding files."""
    sizes = aggregate(
        ranges.assign(packed_df.select("id", "n_tokens")),
        ["id_range"],
        n="sum(n_tokens)",
    )
    sizes = sizes.toArrow().sort_by("id_range")
    start_offsets = arrays.lengths_to_offsets(sizes["n"].to_numpy())[:-1]
    table = pa.table({"id_range": sizes["id_range"], "range_start": start_offsets})
    return packed_df.sparkSession.createDataFrame(table)
