"""Release an extract's analysis tables to a study, de-identified but still joinable."""

from __future__ import annotations

import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from wardline.functions.text import Sql, identifier
from wardline.functions.times import MICROS_PER_MINUTE, micros_between
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.plans.consent import PAIR_KEYS
from wardline.plans.extract import (
    DETAIL_TABLES,
    ENCOUNTERS_TABLE,
    INPATIENT_CASES_TABLE,
)
from wardline.quality.profiles import QUASI_IDENTIFIERS, flag_small_cells
from wardline.sources.delivery import deliver
from wardline.sources.store import TableStore

RELEASE_KIND = "release"
WITHHELD_COLUMNS = ("kkname", "iknr", "plz", "zipcode", "geburtsjahr", "cedis_text")
ALIAS_COLUMNS = {"encounter_num": "encounter_alias", "patient_num": "patient_alias"}

_MIN_KEY_LENGTH = 16


@dataclass(frozen=True)
class StudyKey:
    """The secret used to derive a study's pseudonymous aliases.

    Derived keys appear in Spark query plans, so secure the event log like the warehouse itself.
    """

    secret: str = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.secret) < _MIN_KEY_LENGTH:
            raise ValueError(f"a study key needs at least {_MIN_KEY_LENGTH} characters")

    def alias(self, id_column: str) -> Sql:
        """Return SQL that pseudonymises a warehouse ID column as 128 bits of a keyed SHA-256."""
        column_key = hmac.digest(
            self.secret.encode(), id_column.encode(), "sha256"
        ).hex()
        return f"left(sha2('{column_key}' || string({id_column}), 256), 32) AS {ALIAS_COLUMNS[id_column]}"


def release_extract(
    extract: Mapping[str, DataFrame], key: StudyKey, store: TableStore
) -> dict[str, DataFrame]:
    """De-identify, write and return a stored extract's analysis tables, replacing any prior release.

    Warehouse IDs are replaced with aliases, ``WITHHELD_COLUMNS`` are dropped, and the short postcode
    is set to null where too few patients share the same postcode, age band and sex. Timestamps are
    converted to minutes since the encounter's arrival. Rows are partitioned and sorted by alias, so
    row order leaks no information.

    Consent withdrawals cannot be applied to a release. Purge the extract and release it again.
    """
    required_columns = {"aufnahme_ts", *QUASI_IDENTIFIERS}
    if ENCOUNTERS_TABLE not in extract or not required_columns <= set(
        extract[ENCOUNTERS_TABLE].columns
    ):
        raise ValueError(
            f"a release needs {ENCOUNTERS_TABLE} with {', '.join(sorted(required_columns))}"
        )
    encounters = extract[ENCOUNTERS_TABLE]
    at_risk = (
        flag_small_cells(encounters).filter("at_risk").select(*PAIR_KEYS, "at_risk")
    )
    arrivals = aggregate(encounters, ["encounter_num"], aufnahme_ts="min(aufnahme_ts)")

    def deidentify(source_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        select_exprs = []
        for column in source_df.schema:
            name = identifier(column.name)
            if column.name in ALIAS_COLUMNS:
                select_exprs.append(key.alias(column.name))
            elif column.name == "plz_kurz":
                select_exprs.append(f"if(at_risk, NULL, {name}) AS {name}")
            elif isinstance(column.dataType, TimestampNTZType):
                minutes = f"{micros_between('aufnahme_ts', name)} / {MICROS_PER_MINUTE}"
                select_exprs.append(f"{minutes} AS {name}")
            elif column.name not in WITHHELD_COLUMNS:
                select_exprs.append(name)
        deidentified_df = joined_df.selectExpr(*select_exprs).hint(
            "rebalance", "encounter_alias"
        )
        return deidentified_df.sortWithinPartitions("encounter_alias")

    tables = {
        ENCOUNTERS_TABLE: deidentify(
            encounters, skew_safe_join(encounters, at_risk, PAIR_KEYS)
        )
    }
    for name in filter(extract.__contains__, DETAIL_TABLES):
        tables[name] = deidentify(
            extract[name], skew_safe_join(extract[name], arrivals, ["encounter_num"])
        )
    return deliver(store, RELEASE_KIND, tables)


def build_linkage_table(
    encounters: DataFrame, key: StudyKey, release: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each cohort row's IDs to its aliases and selected released values. For the data owner only."""
    detail_aliases = (release[name].select("encounter_alias") for name in DETAIL_TABLES)
    detail_counts = aggregate(
        reduce(DataFrame.union, detail_aliases), ["encounter_alias"], n="count(1)"
    )
    cases = release[INPATIENT_CASES_TABLE].select("encounter_alias", "aufnahmedatum")
    return (
        encounters.selectExpr(*PAIR_KEYS, *map(key.alias, PAIR_KEYS))
        .join(release[ENCOUNTERS_TABLE], list(ALIAS_COLUMNS.values()))
        .join(cases, "encounter_alias", "left")
        .join(detail_counts, "encounter_alias", "left")
        .selectExpr(
            *PAIR_KEYS,
            *ALIAS_COLUMNS.values(),
            "plz_kurz",
            "entlassung_ts AS stay_minutes",
            "aufnahmedatum AS admission_minutes",
            "coalesce(n, 0) AS detail_rows",
        )
    )
