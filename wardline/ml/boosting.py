"""Gradient-boosted tree classifiers for raw DataFrames.

MLlib's trees require numeric vectors without nulls and a 0/1 label. The pipeline built here also
handles missing values, categorical features and multiclass labels, and never drops rows during
scoring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.numbers import as_indicator
from wardline.functions.text import Sql, identifier, literal
from wardline.ml.preparation import FEATURES_COLUMN, WEIGHT_COLUMN, TrainingSet
from wardline.session import run_concurrently
from wardline.sources.files import Location, PathLike
from wardline.sources.scratch import checkpoint_to_shared_folder
from wardline.sources.store import TableStore

BINARY_CLASSES = ("0", "1")

_METADATA_FILE = "description.json"
_PIPELINE_DIR = "pipeline"
_BEST_CLASS_POSITION_SQL = "array_position(_chances, array_max(_chances))"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    Attributes:
        trees, depth, step: number of trees, maximum tree depth and learning rate.
        bins: number of bins for numeric features; increased if a feature has more categories.
        min_leaf_rows: minimum number of training rows per leaf.
        min_category_rows: categories with fewer rows than this are treated as unseen.
        max_categories: maximum cardinality of a categorical feature. Features above it are
            rejected, as they are unlikely to be truly categorical.
    """

    trees: int = 10
    depth: int = 3
    step: float = 0.3
    bins: int = 128
    min_leaf_rows: int = 20
    min_category_rows: int = 1
    max_categories: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline of feature preprocessing stages and boosted trees.

    ``classes`` is empty for a 0/1 label. Otherwise each class has a one-vs-rest ensemble, and the
    probabilities are the softmax of the class scores.
    """

    pipeline: PipelineModel
    label: str
    features: Sequence[str]
    categorical: Sequence[str]
    classes: Sequence[str]

    @property
    def ensembles(self) -> list[GBTClassificationModel]:
        return [
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, GBTClassificationModel)
        ]

    @property
    def score_factor(self) -> float:
        """The factor that converts an ensemble's margin (weighted leaf sum) to its class score.

        The margin is half the log-odds. With k classes, one-vs-rest odds overstate the differences
        between classes by k / (k - 1); see Friedman, "Greedy Function Approximation".
        """
        return 2 - 2 / len(self.classes) if self.classes else 2.0

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) or ``probabilities`` (by class), then ``prediction``.

        Ties resolve to the first class. The input needs no label and may be a streaming DataFrame.
        """
        input_columns = [identifier(column) for column in df.columns]
        if self.classes:
            classes_sql = f"array({', '.join(map(literal, self.classes))})"
            output_exprs = [
                f"map_from_arrays({classes_sql}, _chances) AS probabilities",
                f"element_at({classes_sql}, int({_BEST_CLASS_POSITION_SQL})) AS prediction",
            ]
        else:
            output_exprs = [
                "_chances[1] AS probability",
                f"{as_indicator('_chances[1] > 0.5')} AS prediction",
            ]
        return self._with_chances(df).selectExpr(*input_columns, *output_exprs)

    def class_probabilities(self, df: DataFrame) -> DataFrame:
        """Explode each row by class, adding ``class_label``, ``probability`` and ``is_predicted``."""
        class_structs_sql = ", ".join(
            f"({literal(name)}, _chances[{i}], {_BEST_CLASS_POSITION_SQL} = {i + 1})"
            for i, name in enumerate(self.classes or BINARY_CLASSES)
        )
        return self._with_chances(df).selectExpr(
            *map(identifier, df.columns),
            f"inline(array({class_structs_sql})) AS (class_label, probability, is_predicted)",
        )

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based feature importances, averaged over the ensembles."""
        totals = sum(
            ensemble.featureImportances.toArray() for ensemble in self.ensembles
        )
        if not totals.any():
            raise ValueError("no tree has a split, so no feature has any importance")
        return dict(zip(self.features, (totals / totals.sum()).tolist()))

    def save(self, spark: SparkSession, folder: PathLike) -> None:
        """Save the model, overwriting any existing one. Plain Spark can load its ``pipeline``."""
        store = TableStore(spark, folder)
        self.pipeline.write().session(spark).overwrite().save(
            store.claim(_PIPELINE_DIR)
        )
        metadata = {
            name: value for name, value in vars(self).items() if name != "pipeline"
        }
        (store.folder / _METADATA_FILE).write_bytes(
            json.dumps(metadata, indent=2).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> Classifier:
        folder = Location(spark, folder)
        if not (folder / _METADATA_FILE).exists():
            raise FileNotFoundError(f"there is no saved model in {folder.path}")
        pipeline = (
            PipelineModel.read().session(spark).load((folder / _PIPELINE_DIR).path)
        )
        return cls(pipeline, **json.loads((folder / _METADATA_FILE).read_bytes()))

    def _with_chances(self, df: DataFrame) -> DataFrame:
        """Add ``_chances``, an array of class probabilities."""
        margins = [
            vector_to_array(ensemble.getRawPredictionCol())[1]
            for ensemble in self.ensembles
        ]
        scores = [margin * self.score_factor for margin in margins]
        scores = scores if self.classes else [F.lit(0.0), *scores]
        score_columns = [f"_score_{i}" for i in range(len(scores))]
        exp_scores = [f"exp({column} - _top_score)" for column in score_columns]
        return (
            self.pipeline.transform(df)
            .withColumns(dict(zip(score_columns, scores)))
            .selectExpr(
                "*", f"array_max(array({', '.join(score_columns)})) AS _top_score"
            )
            .selectExpr("*", f"{' + '.join(exp_scores)} AS _total")
            .selectExpr(
                "*",
                f"array({', '.join(f'{term} / _total' for term in exp_scores)}) AS _chances",
            )
        )


def get_stage_folder(
    spark: SparkSession, folder: PathLike, stage: Transformer
) -> Location:
    """Return the folder of a pipeline stage within a saved model."""
    stages_folder = Location(spark, folder) / _PIPELINE_DIR / "stages"
    return stages_folder / next(
        name for name in stages_folder.names() if name.endswith(stage.uid)
    )


def fit_classifier(
    df: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> Classifier:
    """Fit a classifier on the given features, by default all columns except the label.

    Numeric columns are continuous and all others are categorical. Unlabelled rows are ignored.
    """
    return fit_classifiers(df, label, features, [boosting])[0]


def fit_classifiers(
    df: DataFrame,
    label: str,
    features: Sequence[str] | None,
    param_grid: Sequence[BoostingParams],
) -> list[Classifier]:
    """Like :func:`fit_classifier`, but fit one model per parameter set with shared preprocessing."""
    spark = df.sparkSession
    features = [c for c in (df.columns if features is None else features) if c != label]
    training_set = TrainingSet.gather(df, label, features)
    classes = training_set.classes()
    targets = [f"string({identifier(label)}) = {literal(name)}" for name in classes]

    @cache
    def prepare_vectors(
        bins: int, max_categories: int, min_category_rows: int
    ) -> _TrainingVectors:
        vocabularies = training_set.vocabularies(max_categories, min_category_rows)
        stages = training_set.vectorizer(vocabularies)
        bins = max([bins, *(len(vocabulary) + 1 for vocabulary in vocabularies)])
        # MLlib caps the number of bins at the row count.
        vectors = PipelineModel(stages).transform(training_set.spread(min_rows=bins))
        # Rows are zipped with their errors by position, so a recovered partition must keep its order.
        vectors = checkpoint_to_shared_folder(
            vectors.select(FEATURES_COLUMN, WEIGHT_COLUMN, identifier(label))
        )
        return _TrainingVectors(stages, vectors, bins, training_set.total_weight)

    def fit_candidate(task: tuple[BoostingParams, _TrainingVectors]) -> Classifier:
        boosting, vectors = task
        fit_target = partial(_fit_ensemble, vectors, boosting)
        ensembles = run_concurrently(spark, fit_target, targets or [identifier(label)])
        for i, ensemble in enumerate(ensembles):
            ensemble.setRawPredictionCol(f"_sums_{i}").setProbabilityCol("")
        pipeline = PipelineModel([*vectors.stages, *ensembles])
        return Classifier(pipeline, label, features, training_set.categorical, classes)

    tasks = [
        (p, prepare_vectors(p.bins, p.max_categories, p.min_category_rows))
        for p in param_grid
    ]
    return run_concurrently(spark, fit_candidate, tasks)


class _TrainingVectors(NamedTuple):
    stages: list[Transformer]
    rows: DataFrame
    bins: int
    total_weight: int


def _fit_ensemble(
    vectors: _TrainingVectors, boosting: BoostingParams, target: Sql
) -> GBTClassificationModel:
    min_weight_fraction = max(boosting.min_leaf_rows - 0.5, 0) / vectors.total_weight
    can_split = min_weight_fraction < 0.5
    estimator = GBTClassifier(
        featuresCol=FEATURES_COLUMN,
        labelCol="_target",
        weightCol=WEIGHT_COLUMN,
        predictionCol="",
        maxIter=boosting.trees,
        maxDepth=boosting.depth if can_split else 0,
        stepSize=boosting.step,
        maxBins=vectors.bins,
        minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
        seed=boosting.seed,
    )
    return estimator.fit(
        vectors.rows.selectExpr(
            FEATURES_COLUMN, WEIGHT_COLUMN, f"double({target}) AS _target"
        )
    )
