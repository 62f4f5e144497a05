from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from wardline.llm import arrays
from wardline.llm.fingerprints import OrderMinHash, fingerprint_documents


def reference_fingerprint(text, hasher):
    def mix(value):
        return int(arrays.mix64(np.array([value % 2**64], np.uint64))[0])

    kmer_counts, occurrences = Counter(), []
    for position in range(max(len(text) - hasher.k + 1, 1)):
        kmer = text[position : position + hasher.k]
        kmer_hash = int(
            arrays.window_hashes(*arrays.to_code_points(pa.array([kmer])), hasher.k)[0][
                0
            ]
        )
        occurrences.append(
            (mix(kmer_hash >> 32 << 32 | kmer_counts[kmer]) >> 32, position)
        )
        kmer_counts[kmer] += 1
    for ring_offset in range(0, 2**32, 2**32 // hasher.tuples):
        ranked = sorted(occurrences, key=lambda entry: (entry[0] - ring_offset) % 2**32)
        min_entries = (ranked * hasher.tuple_size)[: hasher.tuple_size]
        digest = 0
        for value, _ in sorted(min_entries, key=lambda entry: entry[1]):
            digest = mix(digest + value)
        yield digest % 2**32


def likeness(hasher, a, b):
    left, right = hasher.signatures(pa.array([a, b]))
    return (left == right).mean()


def test_signatures_match_reference():
    hasher = OrderMinHash(k=4, tuple_size=3, tuples=16)
    texts = [
        generate_text(1, 60),
        "ab",
        "abcde",
        "abab" * 20,
        "😀é" * 9,
        generate_text(1, 60),
    ]
    expected = [list(reference_fingerprint(text, hasher)) for text in texts]
    assert hasher.signatures(pa.array(texts)).tolist() == expected


def test_similarity_decreases_with_edits_reordering_and_repetition():
    hasher = OrderMinHash(k=12, tuples=512)
    text = generate_text("a", 900)
    edited = [
        text[: len(text) - n] + generate_text("b", 900)[:n]
        for n in (0, 100, 1000, 3000, len(text))
    ]
    similarities = [likeness(hasher, text, other) for other in edited]
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.02
    # Both variants have nearly the same k-mer set as the original, so plain MinHash would score
    # them as almost identical to it.
    assert 0.4 < likeness(hasher, text, text[2800:] + text[:2800]) < 0.6
    assert likeness(hasher, text, text * 2) < 0.4


def test_spark_similarity_matches_numpy(spark):
    hasher = OrderMinHash()
    a = generate_text(1, 200)
    b = generate_text(1, 150)
    df = spark.createDataFrame([(a, b)], "a string, b string")
    fingerprints_df = df.select(
        hasher.column("a").alias("a"), hasher.column("b").alias("b")
    )
    assert fingerprints_df.select(hasher.likeness("a", "b")).first()[0] == likeness(
        hasher, a, b
    )


def test_edge_case_rows_and_empty_table(odd_documents, no_documents):
    actual = Counter(map(tuple, fingerprint_documents(odd_documents).collect()))
    signatures = (
        OrderMinHash().signatures(pa.array([row[1] or ""])).tobytes()
        for row in EDGE_CASE_ROWS
    )
    assert actual == Counter(
        (row[0], signature) for row, signature in zip(EDGE_CASE_ROWS, signatures)
    )
    assert actual[1, bytes(256)] == actual[2, bytes(256)] == 1
    assert fingerprint_documents(no_documents).collect() == []
