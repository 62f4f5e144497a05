"""Map-side key filtering with bitmaps and Bloom filters to avoid shuffles.

A key list quickly becomes too large to broadcast, and joining to it then shuffles every row. These
operators pack the keys into 64-bit words and broadcast at most ``max_words`` of them. The key
DataFrame is evaluated more than once, so it should be cheap to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import bitsets
from wardline.functions.text import Sql, identifier
from wardline.operators.grouping import aggregate
from wardline.operators.joins import is_broadcast_enabled, skew_safe_join

_MAX_WORDS = 2_000_000
_KEYS_PER_WORD = 4
# Offsets into a key's hash from which its Bloom filter bit positions are derived.
_HASH_SHIFTS = (40, 46, 52, 58)
# Sentinel word index for null keys; no integer key maps to it.
_NULL_WORD = 2**62


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = _MAX_WORDS
) -> DataFrame:
    """Return exactly the rows whose integer key is in ``keys_df``, using null-safe equality.

    No rows are shuffled if the key bitmap fits in ``max_words``. Otherwise, rows are pre-filtered
    using :func:`with_bloom_filter_flag` and a semi join removes the false positives.
    """
    keys_df = keys_df.select(key)
    key_expr = f"bigint({identifier(key)})"
    if is_broadcast_enabled(df.sparkSession):
        word_index = f"coalesce({bitsets.word(key_expr)}, {_NULL_WORD})"
        bit_mask = f"coalesce({bitsets.bit_mask(key_expr)}, 1L)"
        bitmap = _build_bitmap(keys_df, word_index, bit_mask)
        if bitmap.count() <= max_words:
            is_in_bitmap = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
            return df.join(F.broadcast(bitmap), is_in_bitmap, "left_semi")
        flagged_df = with_bloom_filter_flag(
            df, keys_df, [key_expr], "_is_likely", max_words
        )
        df = flagged_df.filter("_is_likely").drop("_is_likely")
    return skew_safe_join(df, keys_df, [key], "left_semi")


def with_bloom_filter_flag(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[Sql],
    flag_col: str,
    max_words: int = _MAX_WORDS,
) -> DataFrame:
    """Add a Bloom filter flag ``flag_col``, true for all keys in ``keys_df`` and for some others.

    The key types must match in both DataFrames. Equal keys get the same flag. The false positive
    rate is below 1%, but rises once the filter size reaches ``max_words``.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    hash_expr = f"xxhash64({', '.join(keys)}) AS _hash"
    word_index = f"pmod(_hash, {num_words:d})"
    bit_mask = " | ".join(
        bitsets.bit_mask(f"shiftright(_hash, {shift})") for shift in _HASH_SHIFTS
    )
    bitmap = _build_bitmap(keys_df.selectExpr(hash_expr), word_index, bit_mask)
    return (
        df.selectExpr("*", hash_expr)
        .join(F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left")
        .withColumn(flag_col, F.expr(f"((_bits | {bit_mask}) = _bits) IS TRUE"))
        .drop("_hash", "_word", "_bits")
    )


def _build_bitmap(keys_df: DataFrame, word_index: Sql, bit_mask: Sql) -> DataFrame:
    word_masks = keys_df.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bits")
    return aggregate(word_masks, ["_word"], _bits="bit_or(_bits)")
