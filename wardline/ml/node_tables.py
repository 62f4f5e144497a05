"""Export of tree ensembles as plain tables that any engine can read and use for scoring.

A table has one row per node. An internal node routes a row to ``left_id`` if its ``feature`` value
is a number at or below ``threshold``, a string in ``left_values``, or null when ``missing_left``
is set. All other rows go to ``right_id``. A class's score is the sum of the ``leaf_value`` reached
in each of its trees, and the probabilities are the softmax of the scores.

Models with numeric features and a 0/1 label also have a short form, without category and class
columns. The probability of class 1 is 1 / (1 + exp(-s)), where s is the sum of the leaves reached.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

from wardline.functions.text import Sql, literal
from wardline.ml.boosting import BINARY_CLASSES, Classifier, get_stage_folder
from wardline.ml.preparation import CATEGORY_PREFIX, MISSING_CATEGORY, MISSING_NUMBER
from wardline.sources.files import PathLike
from wardline.sources.schemas import conform_to_schema
from wardline.sources.store import TableStore

EXPORTED_NODES_TABLE = "tree_nodes"
CLASSIFIER_NODES_TABLE = "classifier_nodes"


def classifier_nodes(spark: SparkSession, model_path: PathLike) -> DataFrame:
    """Return the node table of any saved model. Every class has a tree, even if just a zero leaf."""
    model = Classifier.load(spark, model_path)
    nodes = _read_nodes(spark, model_path, model)
    if model.classes:
        return nodes
    last_tree_id = f"{model.ensembles[0].getNumTrees}L"
    zero_leaf = spark.range(1).selectExpr(
        f"{last_tree_id} * {_node_ids_per_tree(model)} AS node_id",
        f"{last_tree_id} AS tree_id",
        f"{literal(BINARY_CLASSES[0])} AS class_label",
        "0D AS leaf_value",
    )
    return nodes.unionByName(zero_leaf, allowMissingColumns=True)


def publish_classifiers(
    model_paths: Mapping[str, PathLike], store: TableStore
) -> DataFrame:
    """Write the nodes of saved models, tagged by model name, overwriting any existing table."""
    node_tables = (
        classifier_nodes(store.spark, path).selectExpr(
            f"{literal(name)} AS model_name", "*"
        )
        for name, path in model_paths.items()
    )
    return store.write(
        CLASSIFIER_NODES_TABLE, reduce(DataFrame.unionByName, node_tables)
    )


def export_nodes(spark: SparkSession, model_path: PathLike) -> DataFrame:
    """Return a saved model's short-form node table. Missing values are routed left."""
    model = Classifier.load(spark, model_path)
    if model.classes or model.categorical:
        raise ValueError(
            "the short form needs numeric features and a 0/1 label; use the full one"
        )
    return _read_nodes(spark, model_path, model).drop(
        "class_label", "left_values", "missing_left"
    )


def publish_nodes(
    model_path: PathLike, store: TableStore, model_name: str | None = None
) -> DataFrame:
    """Write a saved model's short-form node table, overwriting any existing one.

    Returns the stored table. If ``model_name`` is given, it uses the warehouse ``model_nodes`` schema.
    """
    nodes = export_nodes(store.spark, model_path)
    if model_name is not None:
        missing_left_sql = "if(leaf_value IS NULL, true, NULL) AS missing_left"
        named_nodes = nodes.selectExpr(
            "*", f"{literal(model_name)} AS model_name", missing_left_sql
        )
        nodes = conform_to_schema(named_nodes, "model_nodes")
    return store.write(EXPORTED_NODES_TABLE, nodes)


def _read_nodes(
    spark: SparkSession, model_path: PathLike, model: Classifier
) -> DataFrame:
    """Read the nodes of all ensembles from the Parquet files saved by MLlib."""
    ensemble_dfs = []
    for ensemble, class_label in zip(
        model.ensembles, model.classes or BINARY_CLASSES[1:]
    ):
        weights_sql = ", ".join(
            f"{model.score_factor * w!r}D" for w in ensemble.treeWeights
        )
        raw_nodes = spark.read.parquet(
            (get_stage_folder(spark, model_path, ensemble) / "data").path
        )
        ensemble_dfs.append(
            raw_nodes.selectExpr(
                f"treeID + {len(ensemble_dfs) * ensemble.getNumTrees}L AS tree_id",
                f"{literal(class_label)} AS class_label",
                f"array({weights_sql})[treeID] AS weight",
                "nodeData.*",
                "nodeData.split.*",
            )
        )
    # Node tables route unseen categories right, so mirror any split that routes them left.
    goes_left = "array_contains(leftCategoriesOrThreshold, double({}))".format
    splits = reduce(DataFrame.unionByName, ensemble_dfs).selectExpr(
        "*",
        "leftChild >= 0 AS is_inner",
        f"get({_vocabularies_sql(model)}, featureIndex) AS vocabulary",
        f"vocabulary IS NOT NULL AND {goes_left('size(vocabulary)')} AS is_mirrored",
    )
    splits = splits.selectExpr(
        "*",
        f"filter(vocabulary, (_, place) -> {goes_left('place')} <> is_mirrored) AS lefts",
    )
    id_offset = f"tree_id * {_node_ids_per_tree(model)}"
    missing_literal = literal(MISSING_CATEGORY)
    strip_prefix_sql = f"text -> substr(text, {len(CATEGORY_PREFIX) + 1})"
    return splits.selectExpr(
        f"{id_offset} + id AS node_id",
        "tree_id",
        "class_label",
        f"get(array({', '.join(map(literal, model.features))}), featureIndex) AS feature",
        "if(vocabulary IS NULL, get(leftCategoriesOrThreshold, 0), NULL) AS threshold",
        f"transform(array_except(lefts, array(NULL, {missing_literal})), {strip_prefix_sql}) AS left_values",
        f"nvl(array_contains(lefts, {missing_literal}), threshold >= {MISSING_NUMBER}) AS missing_left",
        f"if(is_inner, {id_offset} + if(is_mirrored, rightChild, leftChild), NULL) AS left_id",
        f"if(is_inner, {id_offset} + if(is_mirrored, leftChild, rightChild), NULL) AS right_id",
        "if(is_inner, NULL, prediction * weight) AS leaf_value",
    )


def _node_ids_per_tree(model: Classifier) -> int:
    return 2 ** (model.ensembles[0].getMaxDepth() + 1)


def _vocabularies_sql(model: Classifier) -> Sql:
    """Build a SQL array of each feature's categories in index order; null for numeric features.

    PySpark pads all lists to the same length with nulls, and unseen categories get the next index.
    """
    indexers = [
        stage
        for stage in model.pipeline.stages
        if isinstance(stage, StringIndexerModel)
    ]
    vocabularies = (
        dict(zip(model.categorical, indexers[0].labelsArray)) if indexers else {}
    )
    vocabularies_json = json.dumps(
        [vocabularies.get(feature) for feature in model.features]
    )
    return f"from_json({literal(vocabularies_json)}, 'ARRAY<ARRAY<STRING>>')"
