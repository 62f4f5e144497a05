import hashlib
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from wardline.llm import queries
from wardline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from wardline.llm.quotient_filter import CountingQuotientFilter


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


@settings(deadline=None, database=None)
@given(st.sampled_from([4, 9, 33, 60]), st.data())
def test_filter_merge_is_lossless(bits, data):
    fingerprints = st.integers(0, 2**bits - 1)
    count_maps = st.dictionaries(
        fingerprints, st.sampled_from([1, 1, 2, 5, 300]), max_size=40
    )
    counters = [
        Counter(counts)
        for counts in data.draw(st.lists(count_maps, min_size=1, max_size=4))
    ]
    filters = [
        CountingQuotientFilter.of(np.fromiter(c.elements(), np.int64), bits)
        for c in counters
    ]
    deserialized = [
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    ]
    merged = CountingQuotientFilter.merged(deserialized)
    assert list(zip(*merged.items())) == sorted(sum(counters, Counter()).items())


def test_filter_is_smaller_than_raw_fingerprints_and_counts_duplicates_in_place():
    fingerprints = np.random.default_rng(1).integers(0, 2**48, 60_000)
    assert len(CountingQuotientFilter.of(fingerprints, 48).to_bytes()) < 5 * len(
        fingerprints
    )
    assert len(CountingQuotientFilter.of(np.full(1_000_000, 77), 48).slots) <= 4


@pytest.mark.parametrize("bits", [60, 6])
def test_groups_match_reference_despite_fingerprint_collisions(spark, bits):
    rows = [(i, generate_text(i % 150, 12)) for i in range(200)]
    rows += [
        (200 + i, generate_text(i, 12).replace(" ", "\n\t" if i % 2 else ""))
        for i in range(20)
    ]
    rows += [(1000 + i, "one hot text") for i in range(120)]
    rows += [(2000, "One hot text"), (2001, "one hot text")]
    result_df = find_exact_duplicates(documents(spark, rows, 7), fingerprint_bits=bits)
    assert_same_rows(result_df, reference_exact_dedup(rows))


def test_edge_case_rows(odd_documents):
    expected = list(reference_exact_dedup(EDGE_CASE_ROWS))
    assert_same_rows(find_exact_duplicates(odd_documents), expected)
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_empty_table(no_documents):
    assert find_exact_duplicates(no_documents).count() == 0


def test_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_folder, "documents.parquet"))).to_view(
            "documents"
        )
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_folder), expected)
