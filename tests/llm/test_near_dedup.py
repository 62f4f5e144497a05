import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, tokenize_words
from wardline.llm import arrays, minhash, near_dedup, queries
from wardline.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_near_dedup(rows, shingle_size):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingles = []
    for words in (tokenize_words(row[1]) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles.append({tuple(words[i : i + shingle_size]) for i in starts})
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 5 * min_size >= 4 * max_size and components[a] != components[b]:
            overlap = len(shingles[a] & shingles[b])
            if 5 * overlap >= 4 * (min_size + max_size - overlap):
                low, high = sorted((components[a], components[b]))
                components = [low if label == high else label for label in components]
    return [
        (row[0], len(shingles[i]), rows[components[i]][0], components[i] == i)
        for i, row in enumerate(rows)
    ]


def changed(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def test_signatures_within_guaranteed_distance_share_an_index_key():
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 256, (1, minhash.SIGNATURE_LENGTH), np.uint8)
    keys = minhash.compute_index_keys(signature)
    for _ in range(200):
        # Worst case: two mismatches in every chunk except one.
        mismatches = rng.permuted(
            np.tile([1, 1, 0, 0, 0, 0, 0, 0], (minhash.NUM_CHUNKS, 1)), axis=1
        )
        mismatches = mismatches.ravel().astype(np.uint8)
        assert not np.isin(
            minhash.compute_index_keys(signature ^ mismatches), keys
        ).any()
        mismatches[rng.choice(np.flatnonzero(mismatches))] = 0
        other = signature ^ mismatches
        assert (
            minhash.hamming_distances(signature, other) == minhash.GUARANTEED_DISTANCE
        )
        assert np.isin(minhash.compute_index_keys(other), keys).any()


def test_pair_is_emitted_only_for_first_shared_key():
    for num_edits in range(6):
        texts = [
            generate_text(num_edits, 100),
            changed(generate_text(num_edits, 100), 0, num_edits),
        ]
        left, right = np.split(
            minhash.ShingleSets.of(pa.array(texts), 2).signatures(), 2
        )
        shared_keys = np.intersect1d(
            minhash.compute_index_keys(left), minhash.compute_index_keys(right)
        ).tolist()
        emitting_keys = [
            key
            for key in shared_keys
            if minhash.hamming_distances(left, right, key) < minhash.SIGNATURE_LENGTH
        ]
        assert emitting_keys == shared_keys[:1] != shared_keys


def test_signature_distances_at_similarity_threshold_are_binomial():
    texts = [
        " ".join(f"{i}-{j}" for j in range(s, s + 90))
        for i in range(2000)
        for s in (0, 10)
    ]
    signatures = minhash.ShingleSets.of(pa.array(texts), 1).signatures()
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(25.5, abs=0.4)
    assert distances.std() == pytest.approx(4.52, abs=0.3)
    keys = minhash.compute_index_keys(signatures)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


@pytest.mark.parametrize(
    "nearness", [NearDedupConfig(2), NearDedupConfig(5, tile_nodes=7, tile_bytes=3000)]
)
def test_groups_match_reference(spark, nearness):
    texts = [generate_text(i, 100) for i in range(40)]
    # A large cluster without its original document, so many members have only a few edges.
    texts += [changed(generate_text("original", 120), i, 1 + i % 8) for i in range(90)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(i, i % 25)}" for i in range(60)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [texts[0].upper(), texts[1].replace(" ", "\n"), *[texts[2]] * 30]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, rows, 5), nearness)
    assert_same_rows(result_df, reference_near_dedup(rows, nearness.shingle_words))


def test_tile_edges_are_independent_of_input_order():
    """Edges must be deterministic: after executor loss, output can mix different task attempts."""
    texts = pa.array([changed(generate_text("original", 200), i, 1) for i in range(12)])
    members = arrays.to_struct_array(
        node=np.arange(12),
        part=np.arange(12),
        is_left=np.ones(12, bool),
        is_right=np.ones(12, bool),
        signature=arrays.matrix_to_binary_array(
            minhash.ShingleSets.of(texts, 5).signatures()
        ),
        text=texts,
    )

    def compute_edges(attempt):
        shuffled = members.take(np.random.default_rng(attempt).permutation(12))
        batch = pa.record_batch(
            {"members": arrays.to_list_array(shuffled, np.array([0, 12]))}
        )
        (tile,) = near_dedup._tiles_with_candidates(batch, NearDedupConfig(), [None])
        forest = near_dedup._spanning_forest(tile, tile.candidates)
        return sorted(tile.field("node").to_numpy()[forest].T.tolist())

    assert len(compute_edges(0)) == 11
    assert compute_edges(0) == compute_edges(1) == compute_edges(2)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e"), (3, "u v w x y"), (4, "u v w x")]
    result_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(shingle_words=2)
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_edge_case_rows(odd_documents):
    expected = reference_near_dedup(EDGE_CASE_ROWS, 5)
    assert_same_rows(find_near_duplicates(odd_documents), expected)
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_empty_table(no_documents):
    assert find_near_duplicates(no_documents).count() == 0


def test_rejects_similarity_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="miss too many"):
        NearDedupConfig(similarity=0.5)


def test_query_matches_reference(spark, sample_folder):
    rows = queries.read_table(spark, sample_folder, "documents").collect()
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_folder),
        reference_near_dedup(rows, 2),
    )
