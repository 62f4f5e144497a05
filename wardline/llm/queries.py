"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    arrays,
    corpus,
    exact_dedup,
    language_id,
    language_model,
    near_dedup,
    packing,
    pieces,
    token_files,
    toxicity,
)
from wardline.llm.tokenizing import TextTokenizer
from wardline.sources.scratch import new_scratch_path
from wardline.sources.warehouse import resolve_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 2

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    tagger = language_id.fit_language_tagger(documents.filter(~held_out))
    return _with_held_out_flag(
        language_id.identify_languages(documents, tagger), held_out
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = pieces.SentencePieceModel.load(spark, model_path)
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    tagger = toxicity.fit_toxicity_tagger(documents, labels)
    return _with_held_out_flag(toxicity.score_toxicity(documents, tagger), held_out)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Assign documents to 2,048-token sequences, with no source or text repeated in a sequence."""
    tokenizer = TextTokenizer.load(spark, tokenizer_path)
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard similarity threshold of 0.8 on word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, near_dedup.NearDedupConfig(shingle_words=2)
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and CRC-32."""
    ids = TextTokenizer.load(spark, tokenizer_path).ids("text", EOS_ID)
    output_path = new_scratch_path(spark, "token-files")
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", ids.alias("ids")
    )
    token_files.write_token_files(encoded, output_path)
    checksum = corpus.make_batch_udf(_crc32_checksums, "long")("ids").alias("ids_crc32")
    reloaded = token_files.read_token_files(spark, output_path)
    return reloaded.select("doc_id", "start", "n_tokens", checksum)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return _with_held_out_flag(
        language_model.score_documents(documents, model), held_out
    )


def _crc32_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, serialised as little-endian 32-bit integers."""
    values, offsets = arrays.flatten_list_array(lists)
    token_arrays = np.split(values.to_numpy().astype("<i4", copy=False), offsets[1:-1])
    return pa.array(map(zlib.crc32, token_arrays), pa.int64())


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes to ``fold`` out of ``of`` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
