"""Entry points for dataset building, training and scoring on a warehouse folder.

If ``model_path`` is omitted, a trained model is saved to scratch storage and is only available for
the lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardline.catalogue import codes, emergency
from wardline.catalogue.groups import TOTAL_LABEL
from wardline.functions.text import matches
from wardline.ml import (
    datasets,
    drift,
    evaluation,
    fever,
    node_tables,
    splits,
    training,
)
from wardline.ml.boosting import BoostingParams, Classifier
from wardline.ml.datasets import ADMISSION_FEATURES
from wardline.ml.node_scoring import score_with_nodes
from wardline.plans.encounters import with_features
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize, new_scratch_path
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse

TRIAGE_LEVELS = ("1", "2", "3", "4", "5")
TUNING_GRID = tuple(
    BoostingParams(depth=depth, trees=trees) for depth in (3, 5) for trees in (10, 30)
)

_VISIT_KEYS = ["encounter_num"]


def train_test_split(
    spark: SparkSession,
    folder: str,
    test_ratio: float = splits.TEST_RATIO,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign each visit to the training or test set using a reproducible random split."""
    visits = Warehouse.in_folder(spark, folder).visits.select(
        "encounter_num", "patient_num"
    )
    return splits.with_test_flag(visits, _VISIT_KEYS, test_ratio, seed)


def fever_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return all Celsius body temperatures with a binary fever label."""
    return datasets.build_fever_dataset(Warehouse.in_folder(spark, folder))


def fever_train_job(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the fever model, then score its dataset with the saved model."""
    model_path = model_path or new_scratch_path(spark, "model")
    result = fever.train_model(Warehouse.in_folder(spark, folder), model_path)
    return training.predict(spark, model_path, result.rows)


def model_export_job(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish a saved fever model as a node table, training one first if none is given."""
    model_path = model_path or fever.train_temporary_model(
        Warehouse.in_folder(spark, folder)
    )
    return node_tables.publish_nodes(model_path, open_store(spark, output))


def admission_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return consented visits with their emergency features, labelled by inpatient admission."""
    return datasets.build_admission_dataset(Warehouse.in_folder(spark, folder))


def vitals_at_physician_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's vital signs as of first physician contact."""
    warehouse = Warehouse.in_folder(spark, folder)
    return datasets.get_vitals_at_physician_contact(warehouse.facts, warehouse.visits)


def patient_visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the patient's prior visits and admissions."""
    warehouse = Warehouse.in_folder(spark, folder)
    return datasets.compute_visit_history(warehouse.facts, warehouse.visits)


def admission_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save an inpatient admission model, then score all consented visits."""
    model_path = model_path or new_scratch_path(spark, "model")
    model, df = _train_admission(admission_dataset(spark, folder), model_path)
    return model.score(df).select(
        *_VISIT_KEYS, "admitted", "is_test", "probability", "prediction"
    )


def admission_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Train an inpatient admission model and rank its features by importance."""
    result = _train_admission(admission_dataset(spark, folder), None)
    return training.rank_feature_importances(spark, result.model)


def admission_feature_drift(
    spark: SparkSession, folder: str, baseline_year: int = 2022
) -> DataFrame:
    """Compute the drift of each admission model feature, per site and quarter."""
    warehouse = Warehouse.in_folder(spark, folder)
    start_dates = warehouse.visits.select(*_VISIT_KEYS, "start_date")
    df = datasets.build_admission_dataset(warehouse).join(start_dates, _VISIT_KEYS)
    return drift.compute_quarterly_drift(df, ADMISSION_FEATURES, baseline_year)


def admission_site_validation(
    spark: SparkSession, folder: str, folds: int = 3
) -> DataFrame:
    """Return out-of-fold admission scores for every visit, with folds grouped by hospital."""
    dataset = materialize(admission_dataset(spark, folder), "dataset")
    df = splits.with_grouped_fold(dataset, "site", folds)
    scores = training.score_out_of_fold(df, "admitted", ADMISSION_FEATURES, folds)
    return scores.select(*_VISIT_KEYS, "site", "admitted", "fold", "probability")


def admission_model_tuning(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Tune the admission model's depth and number of trees, and save the best model."""
    return training.tune_hyperparameters(
        admission_dataset(spark, folder),
        "admitted",
        ADMISSION_FEATURES,
        keys=_VISIT_KEYS,
        candidates=TUNING_GRID,
        model_path=model_path or new_scratch_path(spark, "model"),
    )


def triage_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a five-level triage classifier, then predict the level of each visit."""
    model_path = model_path or new_scratch_path(spark, "model")
    model, df = _train_triage(admission_dataset(spark, folder), model_path)
    return model.score(df).selectExpr(
        *_VISIT_KEYS, "triage", "is_test", "prediction AS predicted_triage"
    )


def class_probability_job(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return triage class probabilities per visit, training a model first if none is given."""
    dataset = admission_dataset(spark, folder)
    if model_path is None:
        dataset = materialize(dataset, "dataset")
        model_path = new_scratch_path(spark, "model")
        _train_triage(dataset, model_path)
    scores = Classifier.load(spark, model_path).class_probabilities(dataset)
    return scores.select(
        *_VISIT_KEYS, "class_label", "triage", "probability", "is_predicted"
    )


def classifier_export_job(
    spark: SparkSession,
    folder: str,
    model_paths: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish saved models as one node table. Defaults to new admission and triage models."""
    if model_paths is None:
        dataset = materialize(admission_dataset(spark, folder), "dataset")
        trainers = {"admission": _train_admission, "triage": _train_triage}
        model_paths = {name: new_scratch_path(spark, "model") for name in trainers}
        run_concurrently(
            spark, lambda name: trainers[name](dataset, model_paths[name]), trainers
        )
    return node_tables.publish_classifiers(model_paths, open_store(spark, output))


def supplied_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every visit's vital signs with each ensemble in the warehouse's node table."""
    warehouse = Warehouse.in_folder(spark, folder)
    vitals = with_features(
        warehouse.visits.select(*_VISIT_KEYS), warehouse.facts, emergency.VITALS
    )
    return score_with_nodes(vitals, warehouse.model_nodes, list(codes.VITAL_SIGNS))


def supplied_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each supplied model's inpatient admission predictions, per site and overall."""
    scores = _score_supplied_models_with_outcome(spark, folder).selectExpr(
        "* EXCEPT (site)", f"explode(array(site, {TOTAL_LABEL})) AS site"
    )
    metrics = evaluation.compute_performance_metrics(
        scores, ["model_name", "site"], "admitted"
    )
    return metrics.withColumnRenamed("n", "visits")


def supplied_model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and observed admission rates by risk decile for each supplied model."""
    scores = materialize(_score_supplied_models_with_outcome(spark, folder), "scores")
    bins = evaluation.compute_calibration_curve(
        scores, ["model_name"], "admitted", key="encounter_num"
    )
    return bins.withColumnsRenamed(
        {"bin": "decile", "n": "visits", "positives": "admitted"}
    )


def _train_admission(
    dataset: DataFrame, model_path: str | None
) -> training.TrainingResult:
    return training.train(
        dataset, "admitted", ADMISSION_FEATURES, keys=_VISIT_KEYS, model_path=model_path
    )


def _train_triage(dataset: DataFrame, model_path: str) -> training.TrainingResult:
    features = [feature for feature in ADMISSION_FEATURES if feature != "triage"]
    labelled_df = dataset.filter(matches("triage", TRIAGE_LEVELS))
    return training.train(
        labelled_df, "triage", features, keys=_VISIT_KEYS, model_path=model_path
    )


def _score_supplied_models_with_outcome(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.in_folder(spark, folder)
    visits = datasets.get_vitals_and_outcome(warehouse.facts, warehouse.visits)
    return score_with_nodes(visits, warehouse.model_nodes, list(codes.VITAL_SIGNS))
