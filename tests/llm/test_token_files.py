import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from wardline.llm import arrays, queries
from wardline.llm.huffman import EncodedSequences, HuffmanCode, compute_code_lengths
from wardline.llm.token_files import (
    read_huffman_code,
    read_token_files,
    write_token_files,
)
from wardline.llm.tokenizing import TextTokenizer, WordCache


def expected_checksums(tokenizer_dir, rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    return [(row[0], len(ids), zlib.crc32(ids)) for row, ids in zip(rows, token_arrays)]


def assert_consecutive(rows):
    rows = sorted(rows, key=lambda row: (row.start, row.n_tokens))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    sort_keys = [
        (row.doc_id is not None, row.doc_id or 0) for row in rows if row.n_tokens
    ]
    assert sort_keys == sorted(sort_keys)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.sampled_from([1, 2, 3, 8, 50, 999]), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit).astype(int)
    candidates = product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, lens) for lens in candidates if sum(2.0**-n for n in lens) <= 1
    )
    assert (
        lengths[0] == 0 and lengths.max() <= limit and (2.0 ** -lengths[1:]).sum() == 1
    )
    assert np.dot(counts, lengths[1:]) == min_cost


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert encoded.content.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert encoded.checkpoints.tolist() == [0, 3]


def test_blocks_decode_independently():
    ids = np.random.default_rng(0).zipf(1.3, 5000) % 3000
    code = HuffmanCode(compute_code_lengths(np.bincount(ids), 11), block_tokens=100)
    encoded = code.encode(ids, np.array([0, len(ids)]))
    for block in (49, 0, 17):
        single_block = EncodedSequences(
            encoded.content,
            encoded.offsets,
            encoded.checkpoints[[block]],
            np.array([0, 1]),
        )
        assert (
            code.decode(single_block, np.array([100])) == ids[100 * block :][:100]
        ).all()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    definition = (tokenizer_dir / name).read_text(encoding="utf-8")
    tokenizer = TextTokenizer(definition)
    reference = Tokenizer.from_str(definition)
    fragments = st.sampled_from(
        [" ", "\n", "'s", "ΟΣ", "́", "\x1c", "\x85", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join), max_size=4))
    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


def test_word_cache_encodes_correctly_when_full():
    def encode_code_points(words):
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_code_points, max_bytes=2000)
    for seed in range(10):
        text = generate_text(seed, 200)
        ids = cache.encode(*arrays.split_words(pa.array([text])))
        assert ids.to_pylist() == [list(map(ord, text.replace(" ", "")))]


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        (int(i), (rng.zipf(1.5, i * 7) % 900).tolist()) for i in rng.permutation(120)
    ]
    rows += [(None, [5]), (40, [70_000, 1]), (40, [70_000, 1]), (500, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    write_token_files(with_conflicting_columns(encoded_df), tmp_path, max_code_bits=12)

    actual = read_token_files(spark, tmp_path).collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual], [(i, ids or []) for i, ids in rows]
    )
    assert_consecutive(actual)
    assert read_huffman_code(spark, tmp_path).lengths.max() == 12
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    stored = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 1 and stored["start"] == sorted(stored["start"])
    assert sum(map(len, stored["bits"])) < 0.6 * sum(stored["n_tokens"])
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, tmp_path)


def test_rejects_negative_token_id(spark, tmp_path):
    with pytest.raises(Exception, match="token ids lie between"):
        write_token_files(
            spark.sql("SELECT 1 AS doc_id, array(3, -1) AS ids"), tmp_path
        )


def test_edge_case_rows(spark, odd_documents, tokenizer_dir, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    checksums_df = queries.token_file_checksums(spark, str(tmp_path))
    assert_same_rows(
        checksums_df.drop("start"), expected_checksums(tokenizer_dir, EDGE_CASE_ROWS)
    )
    assert_consecutive(checksums_df.collect())


def test_empty_table(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_file_checksums(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_folder, tokenizer_dir):
    rows = queries.read_table(spark, sample_folder, "documents").collect()
    checksums_df = queries.token_file_checksums(spark, sample_folder)
    assert_same_rows(
        checksums_df.drop("start"), expected_checksums(tokenizer_dir, rows)
    )
    assert_consecutive(checksums_df.collect())
