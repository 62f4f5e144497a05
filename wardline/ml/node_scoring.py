"""Scoring with tree ensembles stored as a node table; see :mod:`wardline.ml.node_tables`.

Traversing the trees with joins would shuffle one row per visit and tree at every level. Instead,
the trees are broadcast and each task traverses them for a whole batch of rows at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wardline.functions.numbers import as_indicator
from wardline.functions.text import identifier
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import RunningAggregate, with_running_aggregates
from wardline.sources.scratch import materialize

MAX_BROADCAST_NODES = 200_000
"""Larger node tables are broadcast in chunks of about this many nodes, without splitting trees."""

_TREE_KEYS = ("model_name", "tree_id")
_NODE_COLUMNS = (
    "leaf_value",
    "feature",
    "threshold",
    "missing_left",
    "left_id",
    "right_id",
)

# A model's root node ids, and a mapping from node id to its ``_NODE_COLUMNS`` values.
_Forest = tuple[list[int], dict[int, list]]


def score_with_nodes(
    df: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Score every row with every ``model_name`` in a node table.

    Returns the non-feature columns, which together must form a unique key, plus ``model_name``,
    ``probability`` and ``prediction``. Features not listed in ``features`` are treated as null.
    In a malformed table, every node without a parent is treated as a root, and a traversal that
    reaches no leaf contributes nothing to the margin.
    """
    sc = df.sparkSession.sparkContext
    key_columns = [column for column in df.columns if column not in features]
    inputs = df.selectExpr(
        *map(identifier, key_columns),
        *(f"double({identifier(name)})" for name in features),
    ).toDF(*key_columns, *features)
    nodes = nodes.select(*_TREE_KEYS, "node_id", *_NODE_COLUMNS)

    node_rows = nodes.limit(max_nodes + 1).collect()
    if len(node_rows) <= max_nodes:
        margins = _compute_margins(
            inputs, key_columns, sc.broadcast(_collect_forests(node_rows))
        )
    else:
        inputs = materialize(inputs, "features")
        partial_margins = []
        for chunk in _iter_node_chunks(nodes, max_nodes):
            forests = sc.broadcast(_collect_forests(chunk.collect()))
            partial_margins.append(
                materialize(_compute_margins(inputs, key_columns, forests), "margins")
            )
            forests.destroy()
        margins = aggregate(
            reduce(DataFrame.unionByName, partial_margins),
            [*key_columns, "model_name"],
            margin="sum(margin)",
        )
    return margins.selectExpr(
        "* EXCEPT (margin)",
        "1 / (1 + exp(-margin)) AS probability",
        f"{as_indicator('margin > 0')} AS prediction",
    )


def _iter_node_chunks(nodes: DataFrame, max_nodes: int) -> Iterator[DataFrame]:
    tree_sizes = aggregate(nodes, _TREE_KEYS, size="count(1)")
    tree_chunks = with_running_aggregates(
        tree_sizes, [], _TREE_KEYS, before=RunningAggregate("sum", "size")
    ).selectExpr(*_TREE_KEYS, f"before DIV {max_nodes:d} AS portion")
    nodes = materialize(skew_safe_join(nodes, tree_chunks, _TREE_KEYS), "nodes")
    for (chunk_id,) in nodes.select("portion").distinct().collect():
        yield nodes.filter(f"portion = {chunk_id}").drop("portion")


def _collect_forests(node_rows: list[Row]) -> dict[str, _Forest]:
    nodes_by_model = defaultdict(dict)
    for model_name, _, node_id, *values in node_rows:
        nodes_by_model[model_name][node_id] = values
    forests = {}
    for model_name, nodes in nodes_by_model.items():
        parent_counts = Counter(
            child for *_, left, right in nodes.values() for child in {left, right}
        )
        multi_parent_ids = [child for child in nodes if parent_counts[child] > 1]
        if multi_parent_ids:
            raise ValueError(
                f"node {multi_parent_ids[0]} of {model_name} has several parents"
            )
        forests[model_name] = sorted(nodes.keys() - parent_counts.keys()), nodes
    return forests


def _compute_margins(
    inputs: DataFrame, key_columns: list[str], forests: Broadcast
) -> DataFrame:
    """Sum the values of the leaves reached, per row and model.

    The executor-side functions are nested so that they are pickled by value, and executors do not
    need this package installed.
    """
    features = [column for column in inputs.columns if column not in key_columns]

    def traverse_forest(
        forest: _Forest, columns: dict[str, np.ndarray], num_rows: int
    ) -> np.ndarray:
        roots, nodes = forest
        margin = np.zeros(num_rows)
        nan_column = np.full(num_rows, np.nan)
        all_indices = np.arange(num_rows)
        stack = [(root, all_indices) for root in roots]
        while stack:
            node_id, row_indices = stack.pop()
            if node_id not in nodes or not len(row_indices):
                continue
            leaf_value, feature, threshold, missing_left, left_id, right_id = nodes[
                node_id
            ]
            if leaf_value is not None:
                margin[row_indices] += leaf_value
                continue
            values = columns.get(feature, nan_column)[row_indices]
            left_mask = values <= (np.nan if threshold is None else threshold)
            if missing_left:
                left_mask |= np.isnan(values)
            stack += [
                (left_id, row_indices[left_mask]),
                (right_id, row_indices[~left_mask]),
            ]
        return margin

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in features
            }
            for model_name, forest in forests.value.items():
                yield pa.record_batch(
                    {
                        **{column: batch[column] for column in key_columns},
                        "model_name": pa.repeat(model_name, batch.num_rows),
                        "margin": traverse_forest(forest, columns, batch.num_rows),
                    }
                )

    output_fields = [
        StructField("model_name", StringType()),
        StructField("margin", DoubleType()),
    ]
    return inputs.mapInArrow(
        score_batches,
        StructType([*(inputs.schema[c] for c in key_columns), *output_fields]),
    )
