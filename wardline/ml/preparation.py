"""Preprocessing of raw columns into feature vectors for MLlib's tree models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from wardline.functions.text import Sql, identifier, literal
from wardline.operators.grouping import aggregate
from wardline.sources.scratch import materialize

FEATURES_COLUMN = "_features"
WEIGHT_COLUMN = "_weight"
MAX_CLASSES = 64

# Missing numbers are imputed with a sentinel below all real values, so one split can isolate them.
MISSING_NUMBER = "-1E300D"
# Real categories are prefixed before indexing, so they cannot collide with the missing sentinel.
MISSING_CATEGORY = "?"
CATEGORY_PREFIX = "="

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows, deduplicated and weighted by their number of occurrences.

    This reduces a dataset of low-cardinality readings to its distinct rows before boosting makes
    many passes over it.
    """

    rows: DataFrame
    label: str
    features: Sequence[str]
    count: int
    total_weight: int
    is_binary: bool

    @classmethod
    def gather(
        cls, dataset: DataFrame, label: str, features: Sequence[str]
    ) -> TrainingSet:
        """Deduplicate and materialize the rows of a dataset that have a non-null label."""
        missing_columns = [
            column for column in (label, *features) if column not in dataset.columns
        ]
        if missing_columns or not features:
            raise ValueError(
                f"need a label and features among {dataset.columns}, not {missing_columns}"
            )
        labelled_df = dataset.filter(f"{identifier(label)} IS NOT NULL")
        columns = [identifier(column) for column in (label, *features)]
        weighted_df = materialize(
            aggregate(labelled_df, columns, **{WEIGHT_COLUMN: "count(1)"}), "examples"
        )
        is_numeric = isinstance(
            dataset.schema[label].dataType, (NumericType, BooleanType)
        )
        is_binary = f"double({identifier(label)}) IN (0, 1)" if is_numeric else "false"
        stats = weighted_df.selectExpr(
            "count(1)", f"sum({WEIGHT_COLUMN})", f"every({is_binary})"
        ).first()
        if stats[0] == 0:
            raise ValueError(f"there are no rows with a value of {label} to learn from")
        return cls(weighted_df, label, features, *stats)

    @property
    def categorical(self) -> list[str]:
        """The categorical (non-numeric) features."""
        schema = self.rows.schema
        return [
            f for f in self.features if not isinstance(schema[f].dataType, NumericType)
        ]

    def classes(self) -> list[str]:
        """Return the distinct label values as strings, or an empty list for a 0/1 label."""
        if self.is_binary:
            return []
        return self._values(
            {self.label: f"string({identifier(self.label)})"}, MAX_CLASSES, 1
        )[0]

    def vocabularies(self, max_categories: int, min_rows: int) -> list[list[str]]:
        """Return each categorical feature's prefixed values that occur at least ``min_rows`` times."""
        if not self.categorical:
            return []
        frequent_values = self._values(
            {f: _categorical_feature_sql(f) for f in self.categorical},
            max_categories,
            min_rows,
        )
        return [sorted({MISSING_CATEGORY, *values}) for values in frequent_values]

    def vectorizer(self, vocabularies: list[list[str]]) -> list[Transformer]:
        """Build pipeline stages that assemble ``FEATURES_COLUMN``, one slot per feature, for any row.

        Out-of-vocabulary categories get the index after the last known category.
        """
        categorical = self.categorical
        input_columns = {
            feature: f"_input_{i}" for i, feature in enumerate(self.features)
        }
        encoded_columns = {
            f: f"{name}_index" if f in categorical else name
            for f, name in input_columns.items()
        }
        columns_sql = ", ".join(
            f"{_categorical_feature_sql(f) if f in categorical else _numeric_feature_sql(f)} AS {name}"
            for f, name in input_columns.items()
        )
        stages = [SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")]
        if categorical:
            indexer = StringIndexerModel.from_arrays_of_labels(
                vocabularies,
                inputCols=[input_columns[feature] for feature in categorical],
                outputCols=[encoded_columns[feature] for feature in categorical],
                handleInvalid="keep",
            )
            stages.append(indexer)
        return [
            *stages,
            VectorAssembler(
                inputCols=list(encoded_columns.values()), outputCol=FEATURES_COLUMN
            ),
        ]

    def spread(self, min_rows: int) -> DataFrame:
        """Repartition for training. Below ``min_rows``, replicate rows and split their weights evenly.

        Boosting runs one job per tree level, so small datasets get few partitions.
        """
        df = self.rows
        if self.count < min_rows:
            num_copies = math.ceil(min_rows / self.count)
            split_weights_sql = f"explode(array_repeat({WEIGHT_COLUMN} / {num_copies}, {num_copies})) AS {WEIGHT_COLUMN}"
            df = df.selectExpr(f"* EXCEPT ({WEIGHT_COLUMN})", split_weights_sql)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        target_partitions = min(self.count // _MIN_ROWS_PER_TASK, parallelism)
        return df.repartition(
            max(2, target_partitions, math.ceil(self.count / _MAX_ROWS_PER_TASK))
        )

    def _values(
        self, exprs: Mapping[str, Sql], max_values: int, min_rows: int
    ) -> list[list[str]]:
        """Collect the distinct values of each named expression that occur at least ``min_rows`` times.

        Raises ``ValueError`` if an expression has more than ``max_values`` of them.
        """
        unpivot_sql = f"posexplode(array({', '.join(exprs.values())})) AS (text, value)"
        counts = aggregate(
            self.rows.selectExpr(WEIGHT_COLUMN, unpivot_sql),
            ["text", "value"],
            weight=f"sum({WEIGHT_COLUMN})",
        )
        rows = counts.filter(f"weight >= {min_rows:d}").take(
            len(exprs) * max_values + 1
        )
        frequent_values = [
            sorted(r.value for r in rows if r.text == i) for i in range(len(exprs))
        ]
        for name, values in zip(exprs, frequent_values):
            if len(values) > max_values:
                kind = "classes" if name == self.label else "categories"
                raise ValueError(f"{name} has more than {max_values} {kind}")
        return frequent_values


def _categorical_feature_sql(feature: str) -> Sql:
    prefixed_sql = f"{literal(CATEGORY_PREFIX)} || string({identifier(feature)})"
    return f"coalesce({prefixed_sql}, {literal(MISSING_CATEGORY)})"


def _numeric_feature_sql(feature: str) -> Sql:
    return f"coalesce(nanvl(double({identifier(feature)}), NULL), {MISSING_NUMBER})"
