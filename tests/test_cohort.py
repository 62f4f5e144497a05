"""Tests for cohort selection and consent, using hand-written cases."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.rows import at, billed, make_fact, make_patient, table, make_visit, warehouse
from wardline import Study
from wardline.plans import cohort, consent, requests


def make_eligible_facts(encounter, **kwargs):
    """Build facts that make an encounter meet all three code criteria."""
    return [
        make_fact("ICD10GM:I10.01", encounter, **kwargs),
        make_fact("CEDIS30:001", encounter, **kwargs),
    ]


def removals(tables, study=Study()):
    rows = cohort.explain_removals(cohort.screen_candidates(tables, study)).collect()
    return {row.encounter_num: row.removed_by for row in rows}


def test_end_date_is_interpreted_as_midnight(spark):
    start_times = [
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2024-12-31",
        "2024-12-31 10:00",
        None,
    ]
    tables = warehouse(
        spark,
        observation_fact=[
            row for n in range(5) for row in make_eligible_facts(n, start="1999-01-01")
        ],
        visit_dimension=[
            make_visit(n, start=start) for n, start in enumerate(start_times)
        ],
        patient_dimension=[make_patient()],
    )
    assert removals(tables) == {1: None, 2: None}
    assert removals(tables, Study(end=at("2024-12-31 23:59"))).keys() == {1, 2, 3}


def test_age_filter_excludes_only_known_underage_patients(spark):
    birth_dates = ["2005-06-01 12:01", "2005-06-01 12:00", None, "2030-01-01"]
    tables = warehouse(
        spark,
        observation_fact=[
            row for n in range(4) for row in make_eligible_facts(n, patient=n)
        ],
        visit_dimension=[make_visit(n) for n in range(4)],
        patient_dimension=[
            make_patient(n, born=birth_date) for n, birth_date in enumerate(birth_dates)
        ],
    )
    assert removals(tables) == {0: "age", 1: None, 2: None, 3: "age"}
    assert removals(tables, Study(min_age=17)) == {0: None, 1: None, 2: None, 3: "age"}
    assert not any(removals(tables, Study(criteria=[])).values())


def test_code_criteria_check_provider_and_modifier(spark):
    diagnosis = make_fact("ICD10GM:S72")
    complaint = billed("75322-8:UNK")
    cases = [
        ("diagnosis", [billed("ICD10GM:I10.01"), make_fact("CEDIS:003")]),
        (
            "complaint",
            [
                make_fact("ICD10GM:I10.01"),
                make_fact("CEDIS:003", modifier="originalText"),
            ],
        ),
        ("code_list", [diagnosis, make_fact("CEDIS30:003")]),
        (
            "code_list",
            [diagnosis, complaint, make_fact("CEDIS:003", modifier="originalText")],
        ),
        ("code_list", [diagnosis, billed("CEDIS:003")]),
        (
            None,
            [diagnosis, complaint, make_fact("ICD10GM:R03.0", modifier="EDREC:DIAG:V")],
        ),
        (None, [diagnosis, make_fact("CEDIS:999")]),
    ]
    tables = warehouse(
        spark,
        observation_fact=[
            row._replace(encounter_num=n)
            for n, (_, rows) in enumerate(cases)
            for row in rows
        ],
        visit_dimension=[make_visit(n) for n in range(len(cases))],
        patient_dimension=[make_patient()],
    )
    assert removals(tables) == {n: case[0] for n, case in enumerate(cases)}
    custom_study = Study(
        diagnosis_patterns=["ICD10GM:S%"],
        complaint_patterns=["CEDIS30:%"],
        listed_complaints=["CEDIS30:003"],
    )
    assert [
        n for n, reason in removals(tables, custom_study).items() if reason is None
    ] == [2]


def test_encounter_with_two_patients_has_two_rows_but_counts_once(spark):
    tables = warehouse(
        spark,
        observation_fact=[
            *make_eligible_facts(1, patient=1),
            billed("P21:ADMR:01", 1, patient=2),
            make_fact("X", 1, patient=3),
            make_fact("X", 1, patient=404),
            make_fact("X", 2, patient=3),
        ],
        visit_dimension=[make_visit(1, patient=9), make_visit(2), make_visit(3)],
        patient_dimension=[
            make_patient(1),
            make_patient(2),
            make_patient(3, born="2020-01-01"),
        ],
    )
    screened = cohort.screen_candidates(tables)
    assert_same_rows(
        cohort.members(screened).select(*consent.PAIR_KEYS), [(1, 1), (1, 2)]
    )
    assert cohort.compute_attrition(screened).first() == (
        2,
        1,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
    )
    assert {
        dtype
        for _, dtype in cohort.compute_attrition(screened, wide_counts=True).dtypes
    } == {"bigint"}


def test_admission_time_prefers_base_row(spark):
    tables = warehouse(
        spark,
        observation_fact=[
            billed("P21:ADMR:01", 1, start=None),
            billed("P21:ADMR:01", 1, modifier="note"),
            billed("P21:ADMR:01", 2, modifier="note", start="2023-02-02"),
            make_fact("P21:ADMR:01", 3),
        ],
        visit_dimension=[make_visit(1), make_visit(2), make_visit(3)],
        patient_dimension=[make_patient()],
    )
    candidates_df = cohort.candidates(tables.facts, tables.visits, tables.patients)
    expected = [(1, None), (2, at("2023-02-02")), (3, None)]
    assert_same_rows(
        candidates_df.select("encounter_num", "p21_aufnahmedatum"), expected
    )


@pytest.mark.parametrize(
    ("kind", "flags"),
    [
        ("PAT", (True, False, False)),
        ("ENC", (False, True, False)),
        ("BIL", (False, False, True)),
    ],
)
def test_consent_exclusion_requires_matching_study_flag_and_id_type(spark, kind, flags):
    # Each patient has two synthetic pseudonyms per ID type; only the second is in the register.
    entries = [
        ("EDREC", "O"),
        ("CERT", "I"),
        ("EDREC", "I"),
        ("CERT", "O"),
        ("EDREC", "o"),
    ]
    pseudonym_parts = [(n, suffix) for n in range(6) for suffix in "ab"]
    other_kind = "ENC" if kind == "PAT" else "PAT"
    tables = warehouse(
        spark,
        observation_fact=[
            make_fact("EDREC:Fall", n, patient=n, text=f"BIL{n}{suffix}")
            for n, suffix in pseudonym_parts
        ],
        patient_mapping=[(n, f"PAT{n}{suffix}") for n, suffix in pseudonym_parts],
        encounter_mapping=[(n, f"ENC{n}{suffix}") for n, suffix in pseudonym_parts],
        optinout_patients=[
            *((*entry, kind, f"{kind}{n}b", None) for n, entry in enumerate(entries)),
            ("EDREC", "I", kind, f"{kind}0b", at("2024-01-01")),
            ("EDREC", "O", other_kind, f"{kind}5b", None),
        ],
        visit_dimension=[make_visit(n) for n in range(6)],
        patient_dimension=[make_patient(n) for n in range(6)],
    )
    exclusions_df = consent.get_exclusions(
        consent.get_encounter_patient_pairs(tables.facts), tables
    )
    assert_same_rows(exclusions_df, [(n, n, *flags, None) for n in (0, 1)])
    reasons = removals(tables, Study(criteria=[]))
    assert reasons == {0: "consent", 1: "consent", 2: None, 3: None, 4: None, 5: None}


def test_request_cohort_matches_equivalent_study(spark, odd_warehouse):
    start = date(2022, 3, 1)
    end = date(2024, 7, 1)
    diagnoses = ["%:S7%"]
    complaints = ["CEDIS:_0%"]
    request_ids = [-(2**63), -1, 63, 64, 10**12]
    requests_df = table(
        spark,
        "extract_requests",
        [(n, start, end, 30, diagnoses, complaints) for n in request_ids],
    )
    study = Study(
        start, end, ["age", "diagnosis", "complaint"], 30, diagnoses, complaints
    )
    pairs = (
        cohort.members(cohort.screen_candidates(odd_warehouse, study))
        .select(*consent.PAIR_KEYS)
        .collect()
    )
    members_df = requests.get_request_members(
        requests.screen_requests(odd_warehouse, requests_df)
    )
    assert pairs
    assert_same_rows(
        members_df,
        [(request_id, *pair) for request_id in request_ids for pair in pairs],
    )


def test_study_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="unknown criterion weight"):
        Study(criteria=["age", "weight"])
    with pytest.raises(TypeError, match="diagnosis_patterns"):
        Study(diagnosis_patterns="ICD10GM:I%")
