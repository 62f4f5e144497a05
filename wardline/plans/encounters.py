"""Build wide tables with one row per encounter and one column per feature."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wardline.catalogue import emergency, labels
from wardline.catalogue.choices import validate_choices
from wardline.functions.numbers import band_label
from wardline.operators.pivot import Feature, pivot_facts
from wardline.plans.cohort import get_cohort_facts

# Columns derived from the cohort row. Only the age band is released, not the exact age.
DEMOGRAPHICS = {
    "geschlecht": "gender",
    "aufnahme_ts": "admission_date",
    "entlassung_ts": "discharge_date",
    "patient_num": "patient_num",
    "encounter_num": "encounter_num",
    "altersgruppe": band_label("age_in_years", labels.AGE_BANDS),
}

ENCOUNTER_COLUMNS = (*DEMOGRAPHICS, *emergency.FEATURES)
"""The 74 columns of the wide encounter table."""


def encounter_table(
    cohort: DataFrame, facts: DataFrame, columns: Sequence[str] = ENCOUNTER_COLUMNS
) -> DataFrame:
    """Return the requested columns for each cohort row, reading only the facts they require."""
    validate_choices("column", columns, ENCOUNTER_COLUMNS)
    df = cohort.selectExpr(
        *(f"{expr} AS {name}" for name, expr in DEMOGRAPHICS.items())
    )
    features = [
        feature for name, feature in emergency.FEATURES.items() if name in columns
    ]
    if features:
        df = with_features(df, get_cohort_facts(cohort, facts), features)
    return df.selectExpr(*columns)


def with_features(
    visits: DataFrame, facts: DataFrame, features: Iterable[Feature]
) -> DataFrame:
    """Add feature columns, null where no fact matches. Assumes few visit rows per encounter."""
    return visits.join(pivot_facts(facts, features), "encounter_num", "left")
