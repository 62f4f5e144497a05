"""Training jobs: split the data, fit and save models, and evaluate them on held-out rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.text import identifier
from wardline.ml import splits
from wardline.ml.boosting import (
    BoostingParams,
    Classifier,
    fit_classifier,
    fit_classifiers,
)
from wardline.ml.evaluation import compute_performance_metrics
from wardline.operators.grouping import aggregate
from wardline.session import run_concurrently
from wardline.sources.files import PathLike
from wardline.sources.literals import create_literal_df
from wardline.sources.scratch import materialize


class TrainingResult(NamedTuple):
    """A fitted model and its full dataset, including the ``is_test`` column."""

    model: Classifier
    rows: DataFrame


def train(
    dataset: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
    *,
    keys: Sequence[str] = (),
    boosting: BoostingParams = BoostingParams(),
    test_ratio: float = splits.TEST_RATIO,
    model_path: PathLike | None = None,
) -> TrainingResult:
    """Hold out a test set, fit on the training set, and save the model if a path is given.

    By default, all columns except the label and keys are features. The test set is never used
    for fitting, including category encoding.
    """
    if features is None:
        features = [column for column in dataset.columns if column not in keys]
    df = splits.with_test_flag(dataset, keys, test_ratio, boosting.seed)
    if keys:
        df = materialize(df, "dataset")
    model = fit_classifier(df.filter("NOT is_test"), label, features, boosting)
    if model_path is not None:
        model.save(dataset.sparkSession, model_path)
    return TrainingResult(model, df)


def predict(
    spark: SparkSession,
    model_path: PathLike,
    data: DataFrame | Iterable[Mapping[str, Any]],
) -> DataFrame:
    """Score a DataFrame or an iterable of row mappings with a saved model."""
    df = data if isinstance(data, DataFrame) else create_literal_df(spark, data)
    return Classifier.load(spark, model_path).score(df)


def accuracy(model: Classifier, df: DataFrame) -> float | None:
    """Return the model's accuracy on the labelled rows, or ``None`` if there are none."""
    label_expr = (
        f"CAST({identifier(model.label)} AS {'STRING' if model.classes else 'INT'})"
    )
    return model.score(df).selectExpr(f"avg(int(prediction = {label_expr}))").first()[0]


def score_out_of_fold(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    folds: int,
    candidates: Sequence[BoostingParams] = (BoostingParams(),),
) -> DataFrame:
    """Score each ``fold`` with a model fitted on the other folds, once per ``candidate`` index.

    The input is read many times, so it should be materialized. All fits run concurrently.
    """

    def score_fold(fold: int) -> list[DataFrame]:
        train_df = df.filter(f"fold <> {fold}")
        validation_df = df.filter(f"fold = {fold}")
        return [
            model.score(validation_df).selectExpr("*", f"{index} AS candidate")
            for index, model in enumerate(
                fit_classifiers(train_df, label, features, candidates)
            )
        ]

    fold_scores = run_concurrently(df.sparkSession, score_fold, range(1, folds + 1))
    return reduce(DataFrame.unionByName, chain.from_iterable(fold_scores))


def tune_hyperparameters(
    dataset: DataFrame,
    label: str,
    features: Sequence[str],
    *,
    keys: Sequence[str],
    candidates: Sequence[BoostingParams],
    model_path: PathLike,
    folds: int = 3,
) -> DataFrame:
    """Compare candidates by cross-validation, then refit the best on all rows and save it.

    Returns one row per candidate. The best has the highest mean ROC AUC, with ties broken by
    fewer trees, then by lower depth.
    """
    spark = dataset.sparkSession
    df = materialize(splits.with_random_fold(dataset, keys, folds), "dataset")
    scores = score_out_of_fold(df, label, features, folds, candidates)
    results = aggregate(
        compute_performance_metrics(scores, ["candidate", "fold"], label),
        ["candidate"],
        rows_scored="sum(n)",
        mean_auc="avg(auc)",
    ).collect()

    def ranking_key(result) -> tuple[float, int, int]:
        params = candidates[result.candidate]
        return result.mean_auc or 0.0, -params.trees, -params.depth

    best_index = max(results, key=ranking_key).candidate
    fit_classifier(df, label, features, candidates[best_index]).save(spark, model_path)
    report = [
        {
            "max_depth": candidates[result.candidate].depth,
            "tree_count": candidates[result.candidate].trees,
            "rows_scored": result.rows_scored,
            "mean_auc": result.mean_auc,
            "is_best": result.candidate == best_index,
        }
        for result in sorted(results)
    ]
    return create_literal_df(spark, report).selectExpr(
        "int(max_depth)",
        "int(tree_count)",
        "rows_scored",
        "double(mean_auc)",
        "is_best",
    )


def rank_feature_importances(spark: SparkSession, model: Classifier) -> DataFrame:
    """Rank the model's features by their share of total gain, most important first."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    records = [
        {"feature": feature, "importance": importance, "place": rank}
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_literal_df(spark, records).selectExpr(
        "feature", "importance", "int(place)"
    )
