"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space. A
shard's filters are merged losslessly, so a fingerprint with a count of one identifies a unique
text. Only the remaining candidates are compared. A duplicate group of any size takes one filter
entry, and one pre-aggregated row per task during the comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.arrays import run_start_mask
from wardline.llm.quotient_filter import CountingQuotientFilter
from wardline.operators.grouping import with_group_aggregates
from wardline.operators.joins import skew_safe_join

Normaliser = Callable[[Column], Column]

_DIGEST_BITS = 60
_ROWS_PER_SHARD = 1_000_000
_BATCHES_PER_BUILD = 256
_MIN_FILTER_BITS = 4


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = corpus.without_white_space,
    fingerprint_bits: int = _DIGEST_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents by normalised text and select one row to keep from each group.

    Returns each input row's ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the
    digest of the normalised text). The row with the most code points in its original text is kept,
    with ties broken by smallest ID. Lowering ``fingerprint_bits`` gives smaller filters and more
    comparisons without changing the result.

    Null, empty and blank texts form one group. Texts are compared in full regardless of length. Null
    IDs sort last. Repeated rows are all counted, and exactly one row per group is kept. An empty
    table gives an empty result, and other columns are ignored.
    """
    texts = corpus.select_id_and_text(documents, id_column, text_column)
    unique_decisions, candidate_decisions = _compute_dedup_decisions(
        texts, normalise, fingerprint_bits
    )
    decisions = unique_decisions.unionByName(candidate_decisions.drop("text_hash"))
    return decisions.withColumnRenamed("id", id_column)


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = corpus.without_white_space,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    texts = corpus.select_id_and_text(documents, id_column, text_column)
    _, candidate_decisions = _compute_dedup_decisions(texts, normalise, _DIGEST_BITS)
    return corpus.filter_kept_rows(
        documents, candidate_decisions, id_column, text_column
    )


def _compute_dedup_decisions(
    texts: DataFrame, normalise: Normaliser, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return separate decisions for rows the filters prove unique and for duplicate candidates."""
    if not _MIN_FILTER_BITS <= bits <= _DIGEST_BITS:
        raise ValueError(f"fingerprints have {_MIN_FILTER_BITS} to {_DIGEST_BITS} bits")
    content = normalise(F.col("text")).cast("binary")
    digests = corpus.stored(
        texts.select("id", F.sha2(content, 256).alias("digest")), "digests"
    )
    leading_bits = f"bigint(conv(left(digest, {_DIGEST_BITS // 4}), 16, 10))"
    fingerprints = digests.selectExpr(
        "id", f"shiftright({leading_bits}, {_DIGEST_BITS - bits}) AS fingerprint"
    )
    repeated_fingerprints = _find_repeated_fingerprints(
        fingerprints.select("fingerprint"), bits
    )
    candidate_ids = skew_safe_join(
        fingerprints, repeated_fingerprints, ["fingerprint"], "left_semi"
    )
    candidate_ids = corpus.stored(candidate_ids.select("id").distinct(), "routed")

    unique_decisions = skew_safe_join(
        digests, candidate_ids, ["id"], "left_anti"
    ).selectExpr(
        "id",
        "id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "digest AS text_sha256",
    )
    candidates = skew_safe_join(texts, candidate_ids, ["id"], "left_semi").select(
        *corpus.ROW_KEY, F.length("text").alias("length"), content.alias("content")
    )
    candidate_decisions = with_group_aggregates(
        corpus.materialize_with_row_ids(candidates, "suspects"),
        ["content"],
        group_size="count(1)",
        best="min(struct(-length, id IS NULL, id, text_hash, row))",
    ).selectExpr(
        *corpus.ROW_KEY,
        "best.id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "sha2(content, 256) AS text_sha256",
    )
    return unique_decisions, candidate_decisions


def _find_repeated_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Find the fingerprints that occur more than once, sharding them by their leading bits."""
    n_shards = max(
        corpus.get_shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() // _ROWS_PER_SHARD,
    )
    filter_bits = max(bits - n_shards.bit_length(), _MIN_FILTER_BITS)

    def build_filters(batches: corpus.Batches) -> corpus.Batches:
        fingerprint_arrays = (
            batch["fingerprint"].to_numpy() for batch in batches if batch.num_rows
        )
        while chunk := list(islice(fingerprint_arrays, _BATCHES_PER_BUILD)):
            values = np.sort(np.concatenate(chunk))
            shard_starts = np.flatnonzero(run_start_mask(values >> filter_bits))
            shards = np.split(values & (1 << filter_bits) - 1, shard_starts[1:])
            filters = [
                CountingQuotientFilter.of(shard, filter_bits).to_bytes()
                for shard in shards
            ]
            yield pa.record_batch(
                {"shard": values[shard_starts] >> filter_bits, "filter": filters}
            )

    def merge_filters(batches: corpus.Batches) -> corpus.Batches:
        merged: list[CountingQuotientFilter] = []
        for batch in batches:
            shard_id = batch["shard"][0].as_py()
            batch_filters = map(
                CountingQuotientFilter.from_bytes, batch["filter"].to_pylist()
            )
            merged = [CountingQuotientFilter.merged([*merged, *batch_filters])]
        values, counts = merged[0].items()
        yield pa.record_batch(
            {"fingerprint": shard_id << filter_bits | values[counts > 1]}
        )

    filters = corpus.map_batches(
        fingerprints, build_filters, "shard long, filter binary"
    )
    return corpus.map_groups(filters, "shard", merge_filters, "fingerprint long")
