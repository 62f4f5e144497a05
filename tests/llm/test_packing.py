import random
from collections import Counter, defaultdict
from itertools import accumulate

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import packing, queries
from wardline.llm.packing import assemble_sequences, best_fit_pack, pack, pack_documents
from wardline.llm.tokenizing import TextTokenizer

COLUMNS = "doc_id long, n_tokens long, source string, cluster long"


def validate_and_group_bins(pieces, capacity):
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        ends = list(accumulate(piece.n_tokens for piece in bin_pieces))
        assert [piece.bin_offset for piece in bin_pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
        for column in ("source", "cluster"):
            values = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))
    return bins


def test_assigns_each_piece_to_best_fit_compatible_bin():
    rng = random.Random(0)
    pieces = [
        (rng.randint(1, 60), 1 << rng.randrange(4), 1 << rng.randrange(30))
        for _ in range(400)
    ]
    bins = []
    for piece, placement in zip(pieces, best_fit_pack(*zip(*pieces), 100)):
        candidates = [
            (-used, bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if (used := sum(size for size, _, _ in bin_pieces)) + piece[0] <= 100
            and not any(
                source == piece[1] or cluster == piece[2]
                for _, source, cluster in bin_pieces
            )
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        assert placement == (bin_id, -used)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)


def test_packs_all_tokens_efficiently_despite_source_and_cluster_skew(spark):
    rng = random.Random(1)
    rows = [
        (i, int(rng.lognormvariate(4, 1)) + 1, f"s{i % 3 and i % 17}", i % 4 and i)
        for i in range(3000)
    ]
    sizes_df = spark.createDataFrame(rows, COLUMNS)
    pieces = pack(sizes_df, 128, group_pieces=1000).collect()
    expected = [
        (i, offset, min(n - offset, 128))
        for i, n, _, _ in rows
        for offset in range(0, n, 128)
    ]
    assert_same_rows([(p.doc_id, p.doc_offset, p.n_tokens) for p in pieces], expected)
    assert (
        sum(row[1] for row in rows) / 128 / len(validate_and_group_bins(pieces, 128))
        > 0.9
    )
    assert_same_rows(pack(sizes_df.repartition(5), 128, group_pieces=1000), pieces)


def test_null_sizes_and_many_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (2, -4, "a", 1),
        (None, 3, "a", 2),
        *[(3, 2, None, None)] * 90,
    ]
    sizes_df = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    pieces = pack(sizes_df, 10, group_pieces=5).collect()
    assert sorted(piece.n_tokens for piece in pieces) == [0, 0, *[2] * 90, 3]
    assert len(validate_and_group_bins(pieces, 10)) < 25


def test_edge_case_rows_and_empty_table(spark, odd_documents, no_documents):
    tokenizer = TextTokenizer.load(spark, queries.WORD_TOKENIZER)
    pieces = pack_documents(odd_documents, tokenizer).collect()
    validate_and_group_bins(pieces, 2048)
    packed_doc_ids = [(piece.doc_id,) for piece in pieces if piece.doc_offset == 0]
    assert_same_rows(packed_doc_ids, [row[:1] for row in EDGE_CASE_ROWS])
    assert [piece.n_tokens for piece in pieces if piece.doc_id in (1, 2, 3)] == [
        1,
        1,
        1,
    ]
    assert pack_documents(no_documents, tokenizer).collect() == []


def test_assembled_sequences_concatenate_piece_tokens(spark):
    tokenizer = TextTokenizer.load(spark, queries.WORD_TOKENIZER)
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(40)])
    pieces_df = pack_documents(docs, tokenizer, capacity=50)
    encoded_df = docs.select("doc_id", tokenizer.ids(end_id=2).alias("ids"))
    token_ids = dict(encoded_df.collect())
    expected = [
        (
            bin_id,
            [
                token
                for p in bin_pieces
                for token in token_ids[p.doc_id][p.doc_offset :][: p.n_tokens]
            ],
            [piece.bin_offset for piece in bin_pieces],
        )
        for bin_id, bin_pieces in validate_and_group_bins(
            pieces_df.collect(), 50
        ).items()
    ]
    assert sum(len(row[1]) for row in expected) == sum(map(len, token_ids.values()))
    assert_same_rows(assemble_sequences(pieces_df, encoded_df), expected)


def test_query_has_high_packing_efficiency(spark, sample_folder):
    pieces = queries.packed_sequences(spark, sample_folder).collect()
    assert len({piece.doc_id for piece in pieces}) == 1000
    assert (
        sum(piece.n_tokens for piece in pieces)
        / 2048
        / len(validate_and_group_bins(pieces, 2048))
        > 0.98
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    sizes_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 7, 1 + id % 40) AS n_tokens",
    )
    options = {"group_pieces": 100, "source_column": None, "cluster_column": None}
    pieces = pack(sizes_df, 64, **options).collect()
    assert (
        len({(piece.bin_id, piece.bin_offset) for piece in pieces})
        == len(pieces)
        == 3000
    )
    assert sum(piece.doc_id is None for piece in pieces) == 1000
    assert (
        max(
            Counter(
                piece.bin_id // packing._BINS_PER_GROUP for piece in pieces
            ).values()
        )
        < 150
    )
    assert Counter(pack(sizes_df.repartition(7), 64, **options).collect()) == Counter(
        pieces
    )
