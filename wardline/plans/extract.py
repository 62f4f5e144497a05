"""Build a study extract, consisting of a cohort and the analysis tables derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame

from wardline.catalogue import billing, codes
from wardline.catalogue.choices import validate_choices
from wardline.operators.joins import filter_to_key_range
from wardline.operators.selectors import select_facts
from wardline.plans import cohort, details, encounters
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.consent import PAIR_KEYS
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import Warehouse

# Output table names used by downstream studies.
COHORT_TABLE = "temp_joindata"
ATTRITION_TABLE = "temp_sample"
ENCOUNTERS_TABLE = "temp_encounter_data"
EMERGENCY_DIAGNOSES_TABLE = "temp_diagnoses"
INPATIENT_DIAGNOSES_TABLE = "temp_icd"
INPATIENT_CASES_TABLE = "temp_fall"
DEPARTMENT_STAYS_TABLE = "temp_fab"
PROCEDURES_TABLE = "temp_ops"

# Selectors for the source facts of each billing table.
_BILLING_SELECTORS = {
    INPATIENT_DIAGNOSES_TABLE: [codes.BILLED_DIAGNOSIS.with_qualifiers],
    INPATIENT_CASES_TABLE: [
        feature.facts for feature in billing.CASE_FEATURES.values()
    ],
    DEPARTMENT_STAYS_TABLE: [codes.DEPARTMENT_STAY.with_qualifiers],
    PROCEDURES_TABLE: [codes.PROCEDURE.with_qualifiers],
}

DETAIL_TABLES = (EMERGENCY_DIAGNOSES_TABLE, *_BILLING_SELECTORS)
TABLES = (COHORT_TABLE, ATTRITION_TABLE, ENCOUNTERS_TABLE, *DETAIL_TABLES)


@dataclass(frozen=True)
class Selection:
    """Output options for an extract. Defaults to all tables and columns.

    Attributes:
        tables: table names from ``TABLES``.
        columns: encounter table columns. The two key columns are always included.
        case_columns: inpatient case table columns, placed after the key column.
        ordered: sort the tables by ``encounter_num``, at the cost of one extra shuffle each.
        wide_counts: use 64-bit attrition counts, for more than two billion encounters.
    """

    tables: Sequence[str] = TABLES
    columns: Sequence[str] = encounters.ENCOUNTER_COLUMNS
    case_columns: Sequence[str] = details.CASE_COLUMNS
    ordered: bool = False
    wide_counts: bool = False

    def __post_init__(self) -> None:
        if not self.tables:
            raise ValueError("choose at least one table")
        validate_choices("table", self.tables, TABLES)
        validate_choices("column", self.columns, encounters.ENCOUNTER_COLUMNS)
        validate_choices("case column", self.case_columns, details.CASE_COLUMNS)

    @property
    def encounter_columns(self) -> list[str]:
        missing_keys = [key for key in PAIR_KEYS if key not in self.columns]
        return list(dict.fromkeys([*missing_keys, *self.columns]))


FULL_SELECTION = Selection()


class Extract:
    """Builder for a study's output tables.

    Candidates are screened once, on first use, and materialized to a scratch table. All tables
    therefore share one cohort snapshot, even if the consent register changes while they are built.
    """

    def __init__(self, warehouse: Warehouse, study: Study = STANDARD_STUDY):
        self.warehouse = warehouse
        self.study = study

    @cached_property
    def screened(self) -> DataFrame:
        return materialize(
            cohort.screen_candidates(self.warehouse, self.study), "screened"
        )

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.members(self.screened)

    @cached_property
    def facts(self) -> DataFrame:
        """Facts filtered to the cohort's ``encounter_num`` range."""
        return filter_to_key_range(self.warehouse.facts, self.cohort, "encounter_num")

    def encounter_table(self, *columns: str) -> DataFrame:
        """Build the encounter table with only its keys and the requested columns."""
        return self.table(ENCOUNTERS_TABLE, Selection(columns=columns))

    def table(self, name: str, selection: Selection = FULL_SELECTION) -> DataFrame:
        """Build a single extract table by name."""
        return self.tables(replace(selection, tables=[name]))[name]

    def tables(self, selection: Selection = FULL_SELECTION) -> dict[str, DataFrame]:
        """Build the selected tables and return them keyed by name."""
        billing_facts = self._billing_facts(selection.tables)
        builders = {
            COHORT_TABLE: lambda: self.cohort,
            ATTRITION_TABLE: lambda: cohort.compute_attrition(
                self.screened, selection.wide_counts
            ),
            ENCOUNTERS_TABLE: lambda: encounters.encounter_table(
                self.cohort, self.facts, selection.encounter_columns
            ),
            EMERGENCY_DIAGNOSES_TABLE: lambda: details.get_emergency_diagnoses(
                self.cohort, self.facts
            ),
            INPATIENT_DIAGNOSES_TABLE: lambda: details.inpatient_diagnoses(
                self.cohort, billing_facts
            ),
            INPATIENT_CASES_TABLE: lambda: details.inpatient_cases(
                self.cohort, billing_facts, selection.case_columns
            ),
            DEPARTMENT_STAYS_TABLE: lambda: details.department_stays(
                self.cohort, billing_facts
            ),
            PROCEDURES_TABLE: lambda: details.inpatient_procedures(
                self.cohort, billing_facts
            ),
        }
        tables = {name: builders[name]() for name in selection.tables}
        if selection.ordered:
            for name in tables.keys() - {ATTRITION_TABLE}:
                tables[name] = tables[name].orderBy("encounter_num")
        return tables

    def create_views(self, selection: Selection = FULL_SELECTION) -> None:
        """Register the selected tables as Spark SQL temporary views."""
        for name, df in self.tables(selection).items():
            df.createOrReplaceTempView(name)

    def _billing_facts(self, table_names: Sequence[str]) -> DataFrame | None:
        """Return the source facts for the requested billing tables, or None if there are none.

        Every billing table except the case table reads its facts multiple times, so the facts
        are materialized in a single warehouse scan unless only the case table needs them.
        """
        billing_tables = [name for name in table_names if name in _BILLING_SELECTORS]
        if not billing_tables:
            return None
        facts = select_facts(
            self.facts, chain(*(_BILLING_SELECTORS[name] for name in billing_tables))
        )
        if billing_tables == [INPATIENT_CASES_TABLE]:
            return facts
        cohort_facts = cohort.get_cohort_facts(self.cohort, facts)
        return materialize(
            cohort_facts.drop("patient_num", "units_cd", "import_date"), "billing"
        )
