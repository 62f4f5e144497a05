"""Best-fit packing of documents into training sequences, with source and cluster constraints.

No sequence contains two pieces from the same source or duplicate cluster. Pieces are hash
partitioned into groups of bounded size, which evenly spreads a skewed source, cluster or duplicated
row, and each group is packed independently. Only sizes are shuffled, never texts.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.tokenizing import TextTokenizer
from wardline.operators.grouping import aggregate, repeat_rows
from wardline.operators.joins import skew_safe_join

_BINS_PER_GROUP = 2**36


def pack_documents(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    capacity: int = 2048,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str | None = "source",
    cluster_column: str | None = None,
) -> DataFrame:
    """Count each document's tokens, plus one EOS token, and :func:`pack` the documents.

    Without a ``cluster_column``, texts that differ only in whitespace form a cluster. A null or
    empty text consists of just the EOS token.
    """
    content_hash = F.xxhash64(
        corpus.without_white_space(corpus.clean_text_column(text_column))
    )
    document_sizes = documents.select(
        corpus.column(id_column).alias("id"),
        (tokenizer.count(text_column) + 1).alias("n_tokens"),
        _column_or_null(source_column).alias("source"),
        (corpus.column(cluster_column) if cluster_column else content_hash).alias(
            "cluster"
        ),
    )
    return pack(document_sizes, capacity, id_column="id").withColumnRenamed(
        "id", id_column
    )


def pack(
    document_sizes: DataFrame,
    capacity: int,
    *,
    group_pieces: int = 4096,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
    source_column: str | None = "source",
    cluster_column: str | None = "cluster",
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens using best fit, without dropping tokens.

    Only documents longer than a bin are split, into full bins and a remainder. Returns one row per
    piece: ``bin_id``, ``bin_offset``, the document's id, ``doc_offset``, ``n_tokens``, ``source``
    and ``cluster``. Bin ids are unique but not consecutive. The result does not depend on the
    order or partitioning of the input.

    A null source or cluster never conflicts. A null or negative size yields one piece of size 0,
    and a null id is packed like any other. Ties between bins go to the oldest. Duplicate rows are
    all packed. Empty input gives an empty result, and other columns are ignored.
    """
    if min(capacity, group_pieces) < 1:
        raise ValueError("bins and groups cannot be empty")
    pieces = document_sizes.select(
        corpus.column(id_column).alias("id"),
        F.greatest(corpus.column(size_column).cast("long"), F.lit(0)).alias("size"),
        _column_or_null(source_column).alias("source"),
        _column_or_null(cluster_column).alias("cluster"),
    ).selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {capacity}L)) AS doc_offset"
    )
    pieces = pieces.selectExpr(
        "id",
        "doc_offset",
        f"least(size - doc_offset, {capacity}) AS n_tokens",
        "source",
        "cluster",
    )
    pieces = corpus.stored(pieces, "pieces")
    grouped_pieces = _assign_groups(pieces, groups=pieces.count() // group_pieces + 1)
    piece_columns = pieces.columns

    def pack_group(batches: corpus.Batches) -> corpus.Batches:
        table = _sort_for_packing(pa.Table.from_batches(batches))
        sizes = table["n_tokens"].to_pylist()
        placements = best_fit_pack(
            sizes, _bits(table["source"]), _bits(table["cluster"]), capacity
        )
        bin_ids, offsets = np.array(list(placements), np.int64).T
        bin_ids += table["group"][0].as_py() * _BINS_PER_GROUP
        output_columns = {"bin_id": bin_ids, "bin_offset": offsets} | {
            name: table[name] for name in piece_columns
        }
        yield from pa.table(output_columns).to_batches()

    schema = f"bin_id long, bin_offset long, {pieces.schema.toNullable().toDDL()}"
    return corpus.map_groups(
        grouped_pieces, "group", pack_group, schema
    ).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame,
    encoded: DataFrame,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Build the token sequence of each packed bin.

    Documents in ``encoded`` must have unique ids and include their EOS tokens. Returns ``bin_id``,
    its token ``ids``, and the start ``offsets`` of its pieces.
    """
    placements = pieces.select(
        corpus.column(id_column).alias("id"),
        "bin_id",
        "bin_offset",
        "doc_offset",
        "n_tokens",
    )
    tokens = encoded.select(corpus.column(id_column), corpus.column(ids_column)).toDF(
        "id", "ids"
    )
    token_slices = skew_safe_join(placements, tokens, ["id"], "inner").selectExpr(
        "bin_id",
        "(bin_offset, slice(ids, int(doc_offset) + 1, int(n_tokens)) AS ids) AS piece",
    )
    bins = aggregate(token_slices, ["bin_id"], held="sort_array(collect_list(piece))")
    return bins.selectExpr(
        "bin_id",
        "flatten(array_compact(held.ids)) AS ids",
        "held.bin_offset AS offsets",
    )


def best_fit_pack(
    sizes: Iterable[int], sources: Iterable[int], clusters: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset of each piece. Sources and clusters are single-bit masks, or 0.

    Bins are kept sorted by remaining capacity. The search starts at the tightest bin that fits the
    piece and stops at the first one whose bitmaps contain neither its source nor its cluster.
    """
    sorted_bins: list[tuple[int, int, int, int]] = []
    for size, source, cluster in zip(sizes, sources, clusters):
        for index in range(bisect_left(sorted_bins, (size,)), len(sorted_bins)):
            remaining, bin_id, source_bitmap, cluster_bitmap = sorted_bins[index]
            if not (source_bitmap & source or cluster_bitmap & cluster):
                del sorted_bins[index]
                break
        else:
            remaining = capacity
            bin_id = len(sorted_bins)
            source_bitmap = 0
            cluster_bitmap = 0
        insort(
            sorted_bins,
            (
                remaining - size,
                bin_id,
                source_bitmap | source,
                cluster_bitmap | cluster,
            ),
        )
        yield bin_id, capacity - remaining


def _column_or_null(name: str | None) -> Column:
    return corpus.column(name) if name else F.lit(None).cast("string")


def _assign_groups(pieces: DataFrame, groups: int) -> DataFrame:
    """Add each piece's hash (``lot``) and ``group``. Duplicate rows are assigned round-robin."""
    piece_counts = aggregate(pieces, pieces.columns, copies="count(1)")
    return repeat_rows(piece_counts, "copies", number_as="copy").selectExpr(
        *pieces.columns,
        f"xxhash64({', '.join(pieces.columns)}) AS lot",
        f"(pmod(lot, {groups}) + copy - 1) % {groups} AS group",
    )


def _sort_for_packing(pieces: pa.Table) -> pa.Table:
    """Sort by descending size, with the most frequent source first as its pieces each need a bin."""
    pieces = pieces.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
    source_codes = _dictionary_encode(pieces["source"])
    most_frequent = np.bincount(source_codes[source_codes >= 0], minlength=1).argmax()
    return pieces.take(np.argsort(source_codes != most_frequent, kind="stable"))


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def _bits(values: pa.ChunkedArray) -> Iterator[int]:
    return (
        0 if code < 0 else 1 << code for code in _dictionary_encode(values).tolist()
    )
