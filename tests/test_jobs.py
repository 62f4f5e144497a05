"""Tests for batch job output, including reruns and recovery from interrupted writes."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.rows import at, make_fact, facts, make_patient, table, make_visit, warehouse
from tests.settings import power_cut, session_settings
from tests.shuffles import count_shuffled_rows
from wardline import Extract, Selection, Study, TableStore, crosscheck
from wardline.jobs import backfill, queries, release
from wardline.jobs.extract import (
    FACT_EXPORT_TABLE,
    export_facts,
    read_extract,
    write_extract,
)
from wardline.jobs.purge import purge_withdrawn
from wardline.jobs.refresh import IncrementalEncounterTable
from wardline.plans import extract
from wardline.quality import validation
from wardline.sources.delivery import MANIFEST_FILE
from wardline.sources.schemas import SchemaError
from wardline.streaming.consent_gate import consent_gate
from wardline.streaming.runner import read_fact_stream

SQL_NAME_BY_TABLE = {
    extract.COHORT_TABLE: "study_cohort",
    extract.ATTRITION_TABLE: "cohort_attrition",
    extract.ENCOUNTERS_TABLE: "encounter_table",
    extract.EMERGENCY_DIAGNOSES_TABLE: "ed_diagnoses",
    extract.INPATIENT_DIAGNOSES_TABLE: "inpatient_diagnoses",
    extract.INPATIENT_CASES_TABLE: "inpatient_cases",
    extract.DEPARTMENT_STAYS_TABLE: "department_stays",
    extract.PROCEDURES_TABLE: "inpatient_procedures",
}


def list_visible_entries(directory):
    return sorted(
        path.name for path in Path(directory).iterdir() if path.name[0] not in "._"
    )


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


class TestExtract:
    def test_rerun_after_failure_overwrites_partial_output(
        self, odd_warehouse, odd_folder, store
    ):
        with power_cut(extract.PROCEDURES_TABLE):
            write_extract(odd_warehouse, store, Study(criteria=[]))
        assert not json.loads((store.folder / MANIFEST_FILE).read_bytes())["complete"]
        write_extract(odd_warehouse, store)
        manifest = json.loads((store.folder / MANIFEST_FILE).read_bytes())
        assert manifest["complete"] and manifest["study"]["end"] == "2024-12-31"
        assert list_visible_entries(store.folder.path) == sorted(SQL_NAME_BY_TABLE)
        for name, sql_name in SQL_NAME_BY_TABLE.items():
            assert_matches_sql(
                store.read(name), crosscheck.statement(sql_name), odd_folder
            )

    def test_writes_only_selected_tables_and_columns(self, odd_warehouse, store):
        selection = Selection(
            [extract.ENCOUNTERS_TABLE, extract.INPATIENT_CASES_TABLE],
            ["ekg_ts"],
            ["zipcode"],
        )
        written_tables = write_extract(odd_warehouse, store, selection=selection)
        assert list_visible_entries(store.folder.path) == sorted(selection.tables)
        assert written_tables[extract.ENCOUNTERS_TABLE].columns == [
            "encounter_num",
            "patient_num",
            "ekg_ts",
        ]
        assert written_tables[extract.INPATIENT_CASES_TABLE].columns == [
            "encounter_num",
            "zipcode",
        ]

    def test_column_values_are_independent_of_selection(self, odd_warehouse):
        cohort_extract = Extract(odd_warehouse)
        projected_df = cohort_extract.encounter_table(
            "plz_kurz", "triagesystem", "labor_ts"
        )
        assert_same_rows(
            projected_df,
            cohort_extract.table(extract.ENCOUNTERS_TABLE).select(projected_df.columns),
        )

    def test_creates_ordered_views(self, spark, odd_warehouse):
        selection = Selection(
            [extract.COHORT_TABLE, extract.ATTRITION_TABLE], ordered=True
        )
        Extract(odd_warehouse).create_views(selection)
        encounter_nums = [
            row.encounter_num for row in spark.table(extract.COHORT_TABLE).collect()
        ]
        assert encounter_nums == sorted(encounter_nums)
        assert spark.table(extract.ATTRITION_TABLE).first()[-1] == len(
            set(encounter_nums)
        )

    @pytest.mark.parametrize("choice", ["tables", "columns", "case_columns"])
    def test_selection_rejects_unknown_names(self, choice):
        with pytest.raises(ValueError, match="unknown .* shoe_size"):
            Selection(**{choice: ["shoe_size"]})

    def test_missing_column_fails_before_writing(self, odd_warehouse, store):
        consent_df = odd_warehouse.consent_register.drop("pat_psn")
        with pytest.raises(
            SchemaError, match="optinout_patients: column pat_psn is missing"
        ):
            write_extract(odd_warehouse.replacing(optinout_patients=consent_df), store)
        assert not store.folder.exists()

    def test_fact_export_partitions_by_record_and_overwrites_on_rerun(
        self, odd_warehouse, store
    ):
        initial_count = export_facts(odd_warehouse, store, Study(criteria=[])).count()
        partitions = ["record=billing", "record=emergency", "record=other"]
        assert list_visible_entries(store.path(FACT_EXPORT_TABLE)) == partitions
        providers_df = (
            store.read(f"{FACT_EXPORT_TABLE}/record=billing")
            .select("provider_id")
            .distinct()
        )
        assert_same_rows(providers_df, [("P21",)])
        assert (
            initial_count
            > 0
            == export_facts(odd_warehouse, store, Study(end=date(2000, 1, 1))).count()
        )


class TestRefresh:
    def test_merge_overwrites_value_only_with_higher_ranked_fact(self, spark, store):
        def make_temperature_fact(encounter_num, start, value):
            return make_fact("LOINC:8329-5", encounter_num, start=start, number=value)

        first_load_df = facts(
            spark,
            make_temperature_fact(1, "2023-01-02", 37),
            make_temperature_fact(2, "2023-01-02", 37),
        )
        older_fact = make_temperature_fact(1, "2023-01-01", 39)
        newer_fact = make_temperature_fact(2, "2023-01-03", None)
        second_load_df = facts(spark, older_fact, newer_fact, make_fact("X", 3))
        IncrementalEncounterTable(store).merge(first_load_df, 1)
        with power_cut("current_encounters"):
            IncrementalEncounterTable(store).merge(second_load_df, 2)
        for load_df, load_id in (
            (first_load_df, 1),
            (second_load_df, 2),
            (second_load_df, 2),
        ):
            IncrementalEncounterTable(store).merge(load_df, load_id)
        result_df = (
            IncrementalEncounterTable(store)
            .read()
            .drop("triage", "verbleib", "p21_aufnahmedatum")
        )
        assert_same_rows(result_df, [(1, 37, 1, 2), (2, None, 1, 2), (3, None, 2, 2)])


class TestPurge:
    def test_purged_extract_matches_fresh_extract(
        self, spark, odd_warehouse, odd_folder, store
    ):
        empty_consent_df = table(spark, "optinout_patients", [])
        initial_tables = write_extract(
            odd_warehouse.replacing(optinout_patients=empty_consent_df), store
        )
        cohort_count, diagnosis_count = (
            initial_tables[t].count()
            for t in (extract.COHORT_TABLE, extract.EMERGENCY_DIAGNOSES_TABLE)
        )

        for failing_table in (extract.PROCEDURES_TABLE, extract.COHORT_TABLE):
            with power_cut(failing_table, emptying=True):
                purge_withdrawn(odd_warehouse, store)
        purge_log = purge_withdrawn(odd_warehouse, store).collect()

        for name in SQL_NAME_BY_TABLE.keys() - {extract.ATTRITION_TABLE}:
            assert_matches_sql(
                store.read(name),
                crosscheck.statement(SQL_NAME_BY_TABLE[name]),
                odd_folder,
            )
        assert (
            len(purge_log)
            == cohort_count - store.read(extract.COHORT_TABLE).count()
            > 0
        )
        removed_count = sum(
            {row.encounter_num: row.diagnoses_removed for row in purge_log}.values()
        )
        assert (
            removed_count
            == diagnosis_count - store.read(extract.EMERGENCY_DIAGNOSES_TABLE).count()
            > 0
        )

        files_before_rerun = list_parquet_files(store.folder.path)
        assert_same_rows(purge_withdrawn(odd_warehouse, store), purge_log)
        assert list_parquet_files(store.folder.path) == files_before_rerun

    def test_keeps_encounter_diagnoses_while_any_patient_remains(self, spark, store):
        encounter_patient_pairs = [(1, 1), (1, 2), (2, 2)]
        tables = warehouse(
            spark,
            observation_fact=[
                make_fact("ICD10GM:I10", e, patient=p)
                for e, p in encounter_patient_pairs
            ],
            visit_dimension=[make_visit(1), make_visit(2)],
            patient_dimension=[make_patient(1), make_patient(2)],
            patient_mapping=[(2, "made-up")],
        )
        selection = Selection([extract.COHORT_TABLE, extract.EMERGENCY_DIAGNOSES_TABLE])
        write_extract(tables, store, Study(criteria=[]), selection)
        withdrawn_at = at("2024-01-01")
        withdrawals = [
            ("EDREC", "O", "PAT", "made-up", day)
            for day in (at("2024-02-02"), withdrawn_at)
        ]
        consent_df = table(spark, "optinout_patients", withdrawals)
        purge_log_df = purge_withdrawn(
            tables.replacing(optinout_patients=consent_df), store
        )
        assert_same_rows(
            purge_log_df,
            [(1, 2, withdrawn_at, False, 0), (2, 2, withdrawn_at, True, 1)],
        )
        assert_same_rows(
            store.read(extract.EMERGENCY_DIAGNOSES_TABLE), [(1, "I10", None, None)]
        )

    @pytest.fixture
    def before_withdrawals(self, spark, odd_warehouse):
        return odd_warehouse.replacing(
            optinout_patients=table(spark, "optinout_patients", [])
        )

    def test_purges_csv_rerun_with_fewer_tables_and_no_cohort_table(
        self, before_withdrawals, odd_warehouse, odd_folder, store
    ):
        initial_selection = Selection(
            [
                extract.COHORT_TABLE,
                extract.INPATIENT_CASES_TABLE,
                extract.PROCEDURES_TABLE,
            ]
        )
        rerun_selection = Selection(
            [extract.ENCOUNTERS_TABLE, extract.PROCEDURES_TABLE]
        )
        write_extract(before_withdrawals, store, selection=initial_selection)
        csv_store = TableStore(store.spark, store.folder.path, "csv")
        write_extract(before_withdrawals, csv_store, selection=rerun_selection)
        with power_cut(extract.ENCOUNTERS_TABLE, emptying=True):
            purge_withdrawn(odd_warehouse, store)
        assert not purge_withdrawn(odd_warehouse, store).isEmpty()
        assert list(read_extract(store)) == rerun_selection.tables
        for name, df in read_extract(store).items():
            assert_matches_sql(
                df, crosscheck.statement(SQL_NAME_BY_TABLE[name]), odd_folder
            )
        assert all(
            csv_store.read(name).isEmpty() for name in initial_selection.tables[:2]
        )

    def test_purges_other_tables_in_store(
        self, spark, before_withdrawals, odd_warehouse, odd_folder, store
    ):
        write_extract(
            before_withdrawals,
            store,
            selection=Selection([extract.EMERGENCY_DIAGNOSES_TABLE]),
        )
        export_facts(before_withdrawals, TableStore(spark, store.folder.path, "json"))
        backfill_job = backfill.MonthlyBackfill(before_withdrawals, store)
        backfill_job.run()
        consent_stream = consent_gate(
            read_fact_stream(spark, odd_folder), before_withdrawals, store
        )
        consent_stream.catch_up()

        purge_log_df = purge_withdrawn(odd_warehouse, store)
        purged_tables = {
            "cohort_fact_export": store.holding(FACT_EXPORT_TABLE)
            .read(FACT_EXPORT_TABLE)
            .drop("record"),
            "encounter_table": backfill_job.read().drop(backfill.MONTH_COLUMN),
            "permitted_facts": consent_stream.read(),
        }
        for sql_name, df in purged_tables.items():
            assert_matches_sql(df, crosscheck.statement(sql_name), odd_folder)
        diagnoses_df = store.read(extract.EMERGENCY_DIAGNOSES_TABLE)
        assert (
            not diagnoses_df.isEmpty()
            and diagnoses_df.join(purge_log_df, "encounter_num").isEmpty()
        )
        assert backfill_job.run() == []

    def test_rejects_store_without_purgeable_tables(self, odd_warehouse, store):
        with pytest.raises(FileNotFoundError, match="no table that can be purged"):
            purge_withdrawn(odd_warehouse, store)


class TestRelease:
    # Dummy keys for testing only.
    KEY, OTHER_KEY = "the first key of a study", "the second key of a study"

    def test_applies_only_expected_deidentification(self, spark, odd_folder, store):
        run_release = queries.extract_release_job
        linkage = run_release(
            spark, odd_folder, study_key=self.KEY, output=store.folder.path
        ).collect()
        aliases = {
            id_col: {r[id_col]: r[alias_col] for r in linkage}
            for id_col, alias_col in release.ALIAS_COLUMNS.items()
        }
        assert all(
            len(set(mapping.values())) == len(mapping) for mapping in aliases.values()
        )

        def fetch_reference_rows(sql_name):
            with connect_duckdb(odd_folder) as connection:
                cursor = connection.execute(crosscheck.statement(sql_name))
                return [
                    dict(zip([c[0] for c in cursor.description], r))
                    for r in cursor.fetchall()
                ]

        arrival_times = {
            row["encounter_num"]: row["aufnahme_ts"]
            for row in fetch_reference_rows("encounter_table")
        }
        risks = {
            (r["encounter_num"], r["patient_num"]): r
            for r in fetch_reference_rows("small_cell_risk")
        }

        def deidentify_value(row, column):
            if isinstance(row[column], datetime):
                return (
                    row[column] - arrival_times[row["encounter_num"]]
                ).total_seconds() / 60
            if (
                column == "plz_kurz"
                and risks[row["encounter_num"], row["patient_num"]]["at_risk"]
            ):
                return None
            return aliases[column][row[column]] if column in aliases else row[column]

        table_names = [extract.ENCOUNTERS_TABLE, *extract.DETAIL_TABLES]
        assert list_visible_entries(store.folder.path) == sorted(table_names)
        for name in table_names:
            rows = fetch_reference_rows(SQL_NAME_BY_TABLE[name])
            expected = [
                [deidentify_value(r, c) for c in r if c not in release.WITHHELD_COLUMNS]
                for r in rows
            ]
            assert_same_rows(store.read(name), expected)
        detail_count = sum(store.read(name).count() for name in extract.DETAIL_TABLES)
        assert (
            sum({row.encounter_num: row.detail_rows for row in linkage}.values())
            == detail_count
        )
        files = [path for path in Path(store.folder.path).rglob("*") if path.is_file()]
        assert not any(self.KEY.encode() in path.read_bytes() for path in files)

    def test_aliases_depend_on_study_key_and_id_column(self, spark):
        keys = [
            release.StudyKey(secret) for secret in (self.KEY, self.OTHER_KEY, self.KEY)
        ]
        ids_df = spark.sql("SELECT 1L AS encounter_num, 1L AS patient_num")
        aliases = ids_df.selectExpr(
            *(key.alias(id_col) for key in keys for id_col in ids_df.columns)
        ).first()
        assert len(set(aliases)) == 4 and aliases[:2] == aliases[4:]

    def test_rejects_invalid_key_or_output_containing_extract(
        self, spark, odd_warehouse, odd_folder, store
    ):
        with pytest.raises(ValueError, match="needs a secret study key"):
            queries.extract_release_job(spark, odd_folder, output=store.folder.path)
        with pytest.raises(ValueError, match="at least 16 characters"):
            release.StudyKey("short")
        written_tables = write_extract(
            odd_warehouse, store, selection=Selection([extract.ENCOUNTERS_TABLE])
        )
        with pytest.raises(FileExistsError, match="cohort extract"):
            release.release_extract(written_tables, release.StudyKey(self.KEY), store)


class TestBackfill:
    STARTS = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-01-20",
        "2023-03-01",
        "2023-03-02",
    ]

    def job(
        self,
        spark,
        store,
        visit_starts=STARTS,
        start=date(2022, 12, 1),
        end=date(2023, 3, 1),
    ):
        tables = warehouse(
            spark,
            observation_fact=[
                make_fact("X", encounter_num)
                for encounter_num in range(len(visit_starts))
            ],
            visit_dimension=[
                make_visit(encounter_num, start=time)
                for encounter_num, time in enumerate(visit_starts)
            ],
            patient_dimension=[make_patient()],
        )
        return backfill.MonthlyBackfill(tables, store, Study(start, end, criteria=[]))

    @staticmethod
    def stored(job):
        return sorted(
            job.read().selectExpr("encounter_num", "month(admission_month)").collect()
        )

    def test_skips_completed_months_and_retries_incomplete_months(self, spark, store):
        job = self.job(spark, store)
        assert self.stored(job) == []
        assert job.run(until=date(2022, 12, 5)) == [date(2022, 12, 1)]
        december_files = list_parquet_files(store.folder.path)
        with power_cut(backfill.TABLE):
            job.run()
        assert job.run() == [date(2023, month, 1) for month in (1, 2, 3)]
        assert job.run() == []
        assert december_files < list_parquet_files(store.folder.path)
        assert self.stored(job) == [(0, 12), (1, 1), (2, 1), (3, 3)]

    def test_completes_partial_month_and_clears_reprocessed_empty_month(
        self, spark, store
    ):
        self.job(spark, store).run()
        rest_of_march_job = self.job(
            spark, store, start=date(2023, 3, 2), end=date(2023, 3, 31)
        )
        assert rest_of_march_job.run() == [date(2023, 3, 1)]
        correction_job = self.job(
            spark, store, [self.STARTS[0], None, None, None, None]
        )
        assert correction_job.run(redo=[date(2023, 1, 9)]) == [date(2023, 1, 1)]
        assert self.stored(correction_job) == [(0, 12), (3, 3), (4, 3)]

    def test_rejects_changed_study_criteria(self, spark, store):
        self.job(spark, store).run()
        with pytest.raises(ValueError, match="other criteria"):
            backfill.MonthlyBackfill(
                warehouse(spark), store, Study(criteria=["age"])
            ).run()


class TestValidation:
    @pytest.mark.parametrize("max_task_rows", [0, 25])
    def test_skew_handling_does_not_change_results(self, odd_warehouse, max_task_rows):
        tables = odd_warehouse.facts, odd_warehouse.visits, odd_warehouse.patients
        validated_df = validation.with_broken_rules(*tables, max_task_rows)
        assert_same_rows(validated_df, validation.with_broken_rules(*tables))

    def test_shuffles_only_potentially_invalid_facts(self, spark):
        valid_facts = [
            make_fact(code, encounter_num)
            for code in "ABCDE"
            for encounter_num in range(400)
        ]
        violations_by_fact = {
            make_fact("A", 7, imported="2024-01-01"): ["repeated"],
            make_fact("F", 8, modifier="note"): ["no_base_row"],
            make_fact("F", 9, start=None): ["no_start"],
            make_fact("F", 10, patient=2): ["no_patient", "other_patient"],
            make_fact("F", 400): ["no_visit"],
        }
        tables = warehouse(
            spark,
            observation_fact=[*valid_facts, *violations_by_fact],
            visit_dimension=[make_visit(encounter_num) for encounter_num in range(400)],
            patient_dimension=[make_patient()],
        )
        validated_df = validation.with_broken_rules(
            tables.facts, tables.visits, tables.patients
        )
        assert 0 < count_shuffled_rows(validated_df, "tval_char") < 100
        assert_same_rows(
            validated_df,
            [
                (*row, violations_by_fact.get(row, []))
                for row in (*valid_facts, *violations_by_fact)
            ],
        )

    def test_disabling_broadcast_joins_does_not_change_results(
        self, spark, odd_warehouse
    ):
        tables = odd_warehouse.facts, odd_warehouse.visits, odd_warehouse.patients
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            full_shuffle_rows = validation.with_broken_rules(*tables).collect()
        assert_same_rows(validation.with_broken_rules(*tables), full_shuffle_rows)

    def test_writes_each_fact_to_exactly_one_status_partition(
        self, odd_warehouse, store
    ):
        facts_df = odd_warehouse.facts
        validated_df = validation.with_broken_rules(
            facts_df, odd_warehouse.visits, odd_warehouse.patients
        )
        validation.write_validated(validated_df, store)
        clean_df, quarantine_df = (
            store.read(f"{validation.VALIDATED_FACTS_TABLE}/status={status}")
            for status in ("clean", "quarantine")
        )
        assert_same_rows(
            clean_df.union(quarantine_df).select(facts_df.columns), facts_df
        )
        assert clean_df.filter("size(broken_rules) > 0").isEmpty()
        assert quarantine_df.filter("size(broken_rules) = 0").isEmpty()

    def test_flags_all_duplicates_except_earliest_import(self, spark):
        import_dates = ["2023-02-02", "2023-01-01", "2023-01-01", None]
        tables = warehouse(
            spark,
            observation_fact=[
                *(make_fact("X", imported=time) for time in import_dates),
                make_fact(
                    "Y", 2, patient=2, modifier="note", start=None, imported=None
                ),
            ],
            visit_dimension=[make_visit()],
            patient_dimension=[make_patient()],
        )
        validated_df = validation.with_broken_rules(
            tables.facts, tables.visits, tables.patients
        )
        assert_same_rows(
            validated_df.select("import_date", "broken_rules"),
            [
                (at("2023-01-01"), []),
                *(
                    (at(time), ["repeated"])
                    for time in ("2023-01-01", "2023-02-02", None)
                ),
                (None, ["no_visit", "no_patient", "no_start", "no_base_row"]),
            ],
        )
