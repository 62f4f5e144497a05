"""The fever model: a minimal end-to-end smoke test, from dataset query to scoring.

The label is derived from the only feature, so a perfect result shows only that the components
work together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.ml import datasets, training
from wardline.ml.boosting import BoostingParams
from wardline.sources.files import PathLike
from wardline.sources.literals import create_literal_df
from wardline.sources.scratch import new_scratch_path
from wardline.sources.warehouse import Warehouse

# Use enough bins to split between any two readings a tenth of a degree apart.
BOOSTING_PARAMS = BoostingParams(trees=5, depth=2, step=0.5, bins=512, min_leaf_rows=1)


def train_model(warehouse: Warehouse, model_path: PathLike) -> training.TrainingResult:
    """Run the stored dataset query, hold out a test set, then fit and save the model."""
    dataset = datasets.build_fever_dataset(warehouse)
    return training.train(
        dataset, "has_fever", boosting=BOOSTING_PARAMS, model_path=model_path
    )


def train_temporary_model(warehouse: Warehouse) -> str:
    """Train a model that is kept for the lifetime of the application, and return its path."""
    model_path = new_scratch_path(warehouse.spark, "model")
    train_model(warehouse, model_path)
    return model_path


def get_temperatures(facts: DataFrame) -> DataFrame:
    """Return all Celsius temperatures as model input, including null values."""
    return facts.filter(codes.IS_CELSIUS_TEMPERATURE).selectExpr(
        "encounter_num", "double(nval_num) AS temperature_celsius"
    )


def score_temperatures(
    facts: DataFrame, model_path: PathLike, inline_values: Iterable[float | None] = ()
) -> DataFrame:
    """Score the warehouse temperatures and any ``inline_values``, tagged by ``source``."""
    spark = facts.sparkSession
    temperatures = get_temperatures(facts).selectExpr("'warehouse' AS source", "*")
    inline_rows = [
        {"source": "inline", "temperature_celsius": value} for value in inline_values
    ]
    if inline_rows:
        temperatures = temperatures.unionByName(
            create_literal_df(spark, inline_rows), allowMissingColumns=True
        )
    return training.predict(spark, model_path, temperatures)
