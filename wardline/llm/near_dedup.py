"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

Documents with identical shingle sets collapse into one node. Nodes that share an index key form a
bucket (see :mod:`wardline.llm.minhash`). Only connected components are needed, so pairs that are
already known to be connected are skipped. This keeps the cost linear for large duplicate clusters:

1. Compare every node with its hub, the most central node in any of its buckets.
2. If a bucket still spans several components, compare every node outside the largest component
   with all other nodes, first by signature and then on the full shingle sets.

Comparisons run in tiles of bounded size, each returning a spanning forest rather than all matching
pairs. Bucket sizes are not capped and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm import arrays, corpus, minhash
from wardline.llm.minhash import ShingleSets
from wardline.operators.graphs import find_component_roots
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.sources.scratch import delete_materialized

_CHUNK_BYTES = 512 * 1024
_MAX_MISS_PROBABILITY = 0.01
_BLOCK_PAIR_COLUMNS = ["block", "other_block"]


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and tile size settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``similarity``. Each side of a tile holds about ``tile_nodes`` documents or
    ``tile_bytes`` of text, whichever is smaller. The tile settings do not affect the results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tile_nodes: int = 1024
    tile_bytes: int = 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_nodes, self.tile_bytes) < 1:
            raise ValueError("shingles and tiles cannot be empty")
        if not 0 < self.similarity <= 1:
            raise ValueError("a similarity lies above 0 and is at most 1")
        if minhash.miss_probability(self.similarity) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                "the index would miss too many pairs below a similarity of 0.7"
            )


def find_near_duplicates(
    documents: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with its id, ``n_shingles``, ``component_id`` (the smallest id in
    its component) and ``kept``. Every match is verified on the full sets of 64-bit shingle hashes.

    Null, empty or blank texts have no shingles and match nothing. A text shorter than the shingle
    size yields one shingle, and long texts are never truncated. The similarity threshold is
    inclusive. Null ids sort last. Duplicate rows are all returned, and exactly one row per
    component is marked as kept. Empty input gives an empty result, and other columns are ignored.
    """
    decisions = _compute_dedup_decisions(
        corpus.select_id_and_text(documents, id_column, text_column), config
    )
    return decisions.drop("text_hash").withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    decisions = _compute_dedup_decisions(
        corpus.select_id_and_text(documents, id_column, text_column), config
    )
    return corpus.filter_kept_rows(documents, decisions, id_column, text_column)


def _compute_dedup_decisions(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    profiles = corpus.materialize_with_row_ids(
        _compute_profiles(texts, config), "profiles"
    )
    first_rows = aggregate(
        profiles.filter("n_shingles > 0"),
        ["set_digest"],
        best="min(struct(id IS NULL, id, text_hash, row, n_bytes, signature))",
    )
    fields = (f"best.{name}" for name in (*corpus.ROW_KEY, "n_bytes", "signature"))
    nodes = corpus.stored(
        first_rows.selectExpr("set_digest", "best.row AS node", *fields), "nodes"
    )

    node_roots = nodes.join(
        _find_component_roots(texts, nodes, config), "node", "left"
    ).selectExpr(
        "set_digest",
        "coalesce(root, node) AS root",
        "struct(id IS NULL, id, text_hash, node) AS ranking",
    )
    components = with_group_aggregates(node_roots, ["root"], best="min(ranking)")
    return skew_safe_join(
        profiles, components.select("set_digest", "best"), ["set_digest"]
    ).selectExpr(
        *corpus.ROW_KEY,
        "n_shingles",
        "if(best IS NULL, id, best.id) AS component_id",
        "best IS NULL OR row = best.node AS kept",
    )


def _compute_profiles(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    def profile_chunk(chunk: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(chunk, config.shingle_words)
        return arrays.to_struct_array(
            n_shingles=shingle_sets.sizes,
            set_digest=shingle_sets.digests(),
            signature=arrays.matrix_to_binary_array(shingle_sets.signatures()),
        )

    schema = "n_shingles long, set_digest binary, signature binary"
    profile_column = corpus.make_text_udf(profile_chunk, schema, _CHUNK_BYTES)("text")
    return texts.withColumn("profile", profile_column).selectExpr(
        *corpus.ROW_KEY, "octet_length(text) AS n_bytes", "profile.*"
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is connected to a smaller one by verified edges."""
    members = corpus.stored(_find_bucket_members(nodes), "members")
    hubs = _assign_hubs(members, nodes, config)
    candidates = skew_safe_join(texts, hubs, corpus.ROW_KEY, "inner").dropDuplicates(
        ["node"]
    )
    candidates = candidates.select("node", "hub", "block", "signature", "text")
    candidates = corpus.stored(candidates, "suspects")

    non_hubs = candidates.filter("node <> hub")
    tile_sides = non_hubs.selectExpr(
        "block AS tile", "node", "false AS is_left"
    ).unionByName(
        non_hubs.selectExpr(
            "block AS tile", "hub AS node", "true AS is_left"
        ).distinct()
    )
    hub_tiles = skew_safe_join(tile_sides, candidates, ["node"], "inner").selectExpr(
        "*", "NOT is_left AS is_right", "node AS part"
    )
    hub_edges = corpus.stored(_verify_candidate_pairs(hub_tiles, config), "spokes")

    hub_matches = hub_edges.selectExpr("other AS node", "node AS centre")
    node_components = candidates.join(hub_matches, "node", "left").selectExpr(
        "*", "nvl(centre, node) AS part"
    )
    pending = skew_safe_join(
        _find_pending_comparisons(members, node_components, config),
        node_components,
        ["node"],
        "inner",
    )
    block_pair_tiles = pending.selectExpr(
        "*",
        "struct(least(block, other_block), greatest(block, other_block)) AS tile",
        "block <= other_block AS is_left",
        "block >= other_block AS is_right",
    )
    roots = find_component_roots(
        hub_edges.unionByName(_verify_candidate_pairs(block_pair_tiles, config))
    )
    delete_materialized(members, candidates, hub_edges)
    return roots


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``key`` and ``node`` for the index keys shared by multiple nodes.

    A key that repeats within a batch is already known to be shared. Only its first row is
    partitioned by key alone; the rest are salted by node, so a hot key cannot overload a task.
    """

    def explode_index_keys(batches: corpus.Batches) -> corpus.Batches:
        for batch in batches:
            keys = minhash.compute_index_keys(
                _to_signature_matrix(batch["signature"])
            ).ravel()
            order = np.argsort(keys)
            keys = keys[order]
            node_ids = batch["node"].to_numpy()[order // minhash.SIGNATURE_LENGTH]
            is_first = arrays.run_start_mask(keys)
            is_singleton = is_first & np.roll(is_first, -1)
            is_first_duplicate = pa.array(is_first, mask=is_singleton)
            yield pa.record_batch(
                {"key": keys, "node": node_ids, "leads_repeats": is_first_duplicate}
            )

    keys = corpus.map_batches(
        nodes.select("node", "signature"),
        explode_index_keys,
        "key long, node long, leads_repeats boolean",
    )
    count_expr = "count(1) OVER (PARTITION BY key, if(NOT leads_repeats, node, NULL))"
    flagged_keys = keys.selectExpr(
        "key", "node", f"leads_repeats IS NOT NULL OR {count_expr} > 1 AS is_shared"
    )
    return flagged_keys.filter("is_shared").select("key", "node")


def _assign_hubs(
    members: DataFrame, nodes: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Assign each bucket member a ``hub`` and a ``block`` of nodes that share that hub.

    A node's centrality is the total size of its buckets, so an original ranks above its copies.
    """
    with_sizes = with_group_aggregates(members, ["key"], size="count(1)")
    with_centrality = with_sizes.selectExpr(
        "key", "node", "sum(size) OVER (PARTITION BY node) AS centrality"
    )
    with_leaders = with_group_aggregates(
        with_centrality, ["key"], leader="max(struct(centrality, node))"
    )
    hubs = aggregate(with_leaders, ["node"], hub="max(leader).node").join(
        nodes.drop("set_digest"), "node"
    )
    tile_count_expr = (
        f"greatest(count(1) / {config.tile_nodes}, sum(n_bytes) / {config.tile_bytes})"
    )
    with_block_counts = with_group_aggregates(
        corpus.stored(hubs, "hubs"), ["hub"], blocks=f"ceil({tile_count_expr})"
    )
    return with_block_counts.selectExpr(
        "*", "xxhash64(hub, pmod(xxhash64(node), blocks)) AS block"
    )


def _find_pending_comparisons(
    members: DataFrame, node_components: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Pair each ``node`` with every ``other_block`` that has a similar signature in another ``part``."""
    member_components = members.join(node_components.select("node", "part"), "node")
    component_sizes = aggregate(member_components, ["key", "part"], size="count(1)")
    split_buckets = aggregate(
        component_sizes, ["key"], size="sum(size)", main="max(struct(size, part))"
    )
    split_buckets = split_buckets.filter("size > main.size").selectExpr(
        "key",
        "main.part AS main_part",
        f"ceil((size - main.size) / {config.tile_nodes}) AS outer_strips",
        f"ceil(size / {config.tile_nodes}) AS strips",
    )
    # Each tile pairs a strip of the nodes outside a bucket's largest component with a strip of all
    # its nodes. Strips contain whole blocks, which limits the number of block pairs a tile emits.
    with_strips = (
        skew_safe_join(members, split_buckets, ["key"], "inner")
        .join(node_components.select("node", "part", "block", "signature"), "node")
        .selectExpr("*", "part <> main_part AS is_outside")
        .selectExpr(
            "*",
            "if(is_outside, pmod(xxhash64(block), outer_strips), -1) AS left_strip",
            "pmod(xxhash64(block), strips) AS right_strip",
        )
    )
    right_cells = "transform(sequence(0L, outer_strips - 1), strip -> strip * strips + right_strip)"
    left_cells = "sequence(left_strip * strips, (left_strip + 1) * strips - 1)"
    tile_members = with_strips.selectExpr(
        "*",
        f"explode(if(is_outside, array_union({right_cells}, {left_cells}), {right_cells})) AS cell",
    ).selectExpr(
        "*",
        "struct(key, cell) AS tile",
        "cell DIV strips = left_strip AS is_left",
        "cell % strips = right_strip AS is_right",
    )

    def find_block_pairs(batches: corpus.Batches) -> corpus.Batches:
        for batch in batches:
            tiles = _tiles_with_candidates(
                batch, config, batch["tile"].field("key").to_pylist()
            )
            required_blocks = np.concatenate(
                [np.empty((3, 0), np.int64), *map(_get_required_blocks, tiles)], axis=1
            )
            table = pa.table(list(required_blocks), ["node", *_BLOCK_PAIR_COLUMNS])
            node_lists = table.group_by(
                _BLOCK_PAIR_COLUMNS, use_threads=False
            ).aggregate([("node", "distinct")])
            yield from node_lists.rename_columns(
                [*_BLOCK_PAIR_COLUMNS, "nodes"]
            ).to_batches()

    schema = "block long, other_block long, nodes array<long>"
    block_pairs = corpus.map_batches(
        _collect_tiles(tile_members, "block"), find_block_pairs, schema
    )
    merged = aggregate(
        block_pairs,
        _BLOCK_PAIR_COLUMNS,
        nodes="array_distinct(flatten(collect_list(nodes)))",
    )
    return merged.selectExpr("explode(nodes) AS node", "other_block")


def _verify_candidate_pairs(
    tile_members: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return each tile's spanning forest of verified edges from left ``node`` to right ``other``."""
    threshold = Fraction(config.similarity).limit_denominator(10_000)

    def verify_batches(batches: corpus.Batches) -> corpus.Batches:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in _tiles_with_candidates(batch, config, repeat(None)):
                shingle_sets = ShingleSets.of(tile.field("text"), config.shingle_words)
                intersection = shingle_sets.intersections(tile.left, tile.right)
                union = (
                    shingle_sets.sizes[tile.left, None]
                    + shingle_sets.sizes[tile.right]
                    - intersection
                )
                is_match = tile.candidates & (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                edges.append(
                    tile.field("node").to_numpy()[_spanning_forest(tile, is_match)]
                )
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "other"]
            )

    return corpus.map_batches(
        _collect_tiles(tile_members, "text"), verify_batches, "node long, other long"
    )


def _collect_tiles(tile_members: DataFrame, payload_column: str) -> DataFrame:
    """Collect each tile's members into one row. The tiling scheme bounds the row size."""
    member_expr = f"struct(node, part, is_left, is_right, signature, {payload_column})"
    rows = tile_members.selectExpr("tile", f"{member_expr} AS member").repartition(
        "tile"
    )
    return aggregate(rows, ["tile"], members="collect_list(member)")


@dataclass(frozen=True)
class _Tile:
    """A tile's members, with a ``candidates`` mask over pairs of ``left`` and ``right`` indices."""

    members: pa.StructArray
    left: np.ndarray
    right: np.ndarray
    candidates: np.ndarray

    def field(self, name: str) -> pa.Array:
        return self.members.field(name)


def _tiles_with_candidates(
    batch: pa.RecordBatch, config: NearDedupConfig, keys: Iterable[int | None]
) -> Iterator[_Tile]:
    """Yield the tiles in which members of different components have similar signatures.

    Given a bucket key, a tile only covers the pairs for which that is the first shared bucket.
    """
    max_distance = max(
        minhash.distance_threshold(config.similarity), minhash.GUARANTEED_DISTANCE
    )
    members, offsets = arrays.flatten_list_array(batch["members"])
    signatures = _to_signature_matrix(members.field("signature"))
    components, is_left, is_right = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("part", "is_left", "is_right")
    )
    for start, stop, key in zip(offsets[:-1].tolist(), offsets[1:].tolist(), keys):
        left, right = (
            side[start:stop].nonzero()[0] + start for side in (is_left, is_right)
        )
        candidates = (
            minhash.hamming_distances(signatures[left], signatures[right], key)
            <= max_distance
        )
        candidates &= components[left, None] != components[right]
        if candidates.any():
            yield _Tile(members[start:stop], left - start, right - start, candidates)


def _get_required_blocks(tile: _Tile) -> np.ndarray:
    """Return a (3, n) array of node, its block, and a block containing one of its candidates."""
    blocks, block_indices = np.unique(
        tile.field("block").to_numpy(), return_inverse=True
    )
    left, right = np.nonzero(tile.candidates)
    left, right = tile.left[left], tile.right[right]
    is_required = np.zeros((len(block_indices), len(blocks)), bool)
    is_required[left, block_indices[right]] = is_required[
        right, block_indices[left]
    ] = True
    member_indices, required_indices = np.nonzero(is_required)
    nodes = tile.field("node").to_numpy()[member_indices]
    return np.stack(
        [nodes, blocks[block_indices[member_indices]], blocks[required_indices]]
    )


def _spanning_forest(tile: _Tile, is_match: np.ndarray) -> np.ndarray:
    """Return the fewest edges that connect the same components, as a (2, n) array of member indices.

    Edges are chosen in node order, not arrival order. A retried task must produce the same forest,
    because mixing partial output from two different forests may not preserve connectivity.
    """
    components = tile.field("part").to_numpy().copy()
    nodes = tile.field("node").to_numpy()
    row_order = np.argsort(nodes[tile.left])
    column_order = np.argsort(nodes[tile.right])
    left = tile.left[row_order]
    right = tile.right[column_order]
    is_match = is_match[np.ix_(row_order, column_order)]
    forest = [np.empty((2, 0), np.int64)]
    for position in np.flatnonzero(is_match.any(axis=1)):
        member = left[position]
        neighbours = right[is_match[position]]
        neighbours = neighbours[components[neighbours] != components[member]]
        if len(neighbours):
            neighbour_components, first_indices = np.unique(
                components[neighbours], return_index=True
            )
            forest.append(
                np.stack(
                    [np.full(len(first_indices), member), neighbours[first_indices]]
                )
            )
            components[np.isin(components, neighbour_components)] = components[member]
    return np.concatenate(forest, axis=1)


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return arrays.to_byte_buffer(signatures)[0].reshape(-1, minhash.SIGNATURE_LENGTH)
