"""Test the analysis table columns against literal expected values."""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.rows import NOON, at, billed, make_fact, facts, table
from wardline.plans import details, encounters

LEFT, RIGHT = "EDREC:TSITE:L", "EDREC:TSITE:R"

# Each case pairs an input fact with all of its expected non-null feature values.
SINGLE_FACT_CASES = [
    (
        make_fact("EDREC:KKNAME", text=" Kasse ", modifier="secondary"),
        {"kkname": " Kasse "},
    ),
    (make_fact("EDREC:ZIPCODE", text="01234"), {"plz": "01234", "plz_kurz": "012"}),
    (billed("EDREC:ZIPCODE", text="99999"), {}),
    (make_fact("EDREC:REFERRAL:RD"), {"zuweisung": "Rettungsdienst"}),
    (make_fact("EDREC:REFERRAL:LOCAL"), {"zuweisung": "LOCAL"}),
    (make_fact("EDREC:REFERRAL"), {"zuweisung": ""}),
    (make_fact("EDREC:TRANSPORT:3"), {"transport": "NAW/NEF/ITW"}),
    (make_fact("EDREC:TRANSPORT:9"), {"transport": "EDREC:TRANSPORT:9"}),
    (make_fact("CEDIS30:003"), {"cedis": "003"}),
    (make_fact("CEDIS:003"), {"cedis": "3"}),
    (make_fact("CEDIS30:UNK"), {"cedis": "999"}),
    (make_fact("75322-8:OTH"), {"cedis": ":OTH"}),
    (make_fact("EDREC:COMPLAINT", text="ä\n" * 9000), {"cedis_text": "ä\n" * 9000}),
    (make_fact("ESI:2"), {"triage": "2", "triagesystem": "ESI"}),
    (make_fact("MTS"), {"triage": "MTS", "triagesystem": "MTS"}),
    (
        make_fact("EDREC:ASSESSMENT:3"),
        {"triage": "3", "triagesystem": "EDREC:ASSESSMENT:3"},
    ),
    (make_fact("EDREC:ASSESSMENT"), {"triage": "", "triagesystem": "Anderes"}),
    (
        make_fact("EDREC:ASSESSMENT", modifier="effectiveTimeLow"),
        {"triage_ts": at(NOON)},
    ),
    (make_fact("EDREC:ASSESSMENT:3", modifier="effectiveTimeLow"), {}),
    (make_fact("LOINC:8329-5", number=101, unit="[degF]"), {"kerntemperatur": 101}),
    (make_fact("LOINC:9267-6", number=4), {"gcs_augen": 4}),
    (make_fact("RANKIN:X", number=2.5), {"rankin": 3}),
    (make_fact("LOINC:75859-9", number=-0.5), {"rankin": -1}),
    (make_fact("RANKIN:X", number="9999999999999.5"), {"rankin": 10**13}),
    (make_fact("EDREC:SPPL:D", modifier=RIGHT), {"pupillenweite_rechts": "weit"}),
    (make_fact("EDREC:RPPL:D", modifier=LEFT), {"pupillenreaktion_links": "traege"}),
    (make_fact("EDREC:SPPL:D"), {}),
    (make_fact("EDREC:ISOLATION:ISO:NEG"), {"isolation_status": "keine Isolation"}),
    (make_fact("EDREC:ISOREASON:A16.9"), {"isolation_grund": "Tuberkulose"}),
    (make_fact("EDREC:PATHOGENE:3MRGN"), {"keime_3mrgn": "3MRGN"}),
    (make_fact("EDREC:PATHOGENE:4MRGN"), {"keime_4mrgn": "EDREC:PATHOGENE:4MRGN"}),
    (make_fact("EDREC:PATHOGENE:OTH:SUSP"), {"keime_andere": "V.a. Andere MRE"}),
    (
        make_fact("LOINC:34534-8:NEG"),
        {"ekg": "EKG nicht durchgefuehrt", "ekg_ts": at(NOON)},
    ),
    (make_fact("LOINC:24725-4", start=None), {"cct": "cCT durchgefuehrt"}),
    (make_fact("EDREC:DISCHARGE:4"), {"verbleib": "Entlassung nach Hause"}),
    (make_fact("SITE:TRANSFER"), {"verbleib": "SITE:TRANSFER"}),
    (make_fact("EDREC:TRANSFER:ZeitpunktVerlegung"), {}),
    (
        make_fact("EDREC:PHYSENCOUNTER", modifier="timeLow"),
        {"start_arztkontakt_ts": at(NOON)},
    ),
]


def make_cohort(spark, *id_pairs):
    schema = """encounter_num long, patient_num long, age_in_years int, gender string,
        admission_date timestamp_ntz, discharge_date timestamp_ntz"""
    return table(
        spark, schema, [(*id_pair, 47, "F", at(NOON), None) for id_pair in id_pairs]
    )


@pytest.fixture(scope="module")
def wide_rows(spark):
    rows = [
        row._replace(encounter_num=index)
        for index, (row, _) in enumerate(SINGLE_FACT_CASES)
    ]
    cohort_df = make_cohort(spark, *((row.encounter_num, 1) for row in rows))
    wide_df = encounters.encounter_table(cohort_df, facts(spark, *rows))
    return {row.encounter_num: row.asDict() for row in wide_df.collect()}


@pytest.mark.parametrize(
    "number", range(len(SINGLE_FACT_CASES)), ids=lambda n: SINGLE_FACT_CASES[n][0][2]
)
def test_fact_populates_only_expected_columns(wide_rows, number):
    row = wide_rows[number]
    populated = {
        k: v
        for k, v in row.items()
        if v is not None and k not in encounters.DEMOGRAPHICS
    }
    assert populated == SINGLE_FACT_CASES[number][1]


def test_wide_table_includes_age_band_but_not_exact_age(wide_rows):
    assert len(wide_rows[0]) == 74
    assert wide_rows[0]["altersgruppe"] == "45-49"
    assert "age_in_years" not in wide_rows[0]


def test_emergency_diagnoses_are_deduplicated_per_instance(spark):
    facts_df = facts(
        spark,
        *[make_fact("ICD10GM:I10", instance=instance) for instance in (1, 1, 2, 3)],
        make_fact("ICD10GM:I10", instance=3, modifier="EDREC:DIAG:F"),
        make_fact(
            "ICD10GM:I10", instance=3, modifier="EDREC:DIAG:V", start="2023-01-01"
        ),
        make_fact(
            "ICD10GM:I10", instance=3, modifier="EDREC:DIAG:G", start="2023-01-02"
        ),
        make_fact("ICD10GM:J18", instance=1, modifier="EDREC:DIAG:F"),
        make_fact("ICD10GM:I10", 2),
    )
    result = details.get_emergency_diagnoses(
        make_cohort(spark, (1, 1), (1, 2)), facts_df
    )
    assert_same_rows(result, [(1, "I10", None, None)] * 2 + [(1, "I10", "f", "G")])


def test_inpatient_diagnoses_preserve_fact_and_cohort_duplicates(spark):
    def make_diagnosis_facts(code, main_code):
        texts = {
            "@": None,
            "diagType": "ND",
            "sdFrom": main_code,
            "certainty": "G",
            "localisation": "L",
        }
        yield from (
            billed(code, modifier=name, text=text) for name, text in texts.items()
        )
        yield billed(code, modifier="cdVersion", number=2023)

    facts_df = facts(
        spark,
        *make_diagnosis_facts("ICD10GM:A", "ICD10GM:I10"),
        *make_diagnosis_facts("ICD10GM:B", "ICD10GM:"),
        billed("ICD10GM:B"),
    )
    secondary_row = (1, "A", "ND", "I10", "2023.00000", "G", "L", "G", "L")
    standalone_row = (1, "B", "ND", "", "2023.00000", "G", "L", None, None)
    result = details.inpatient_diagnoses(make_cohort(spark, (1, 1), (1, 2)), facts_df)
    assert_same_rows(result, [secondary_row] * 2 + [standalone_row] * 4)


def test_inpatient_cases_require_admission_date_and_decode_merge_codes(spark):
    merge_codes = ["P21:MERGE:J", "P21:MERGE:JA", "P21:MERGE:OG", "P21:MERGE:J"]
    facts_df = facts(
        spark,
        *(
            billed(code, encounter_num)
            for encounter_num, code in enumerate(merge_codes)
        ),
        *(billed("P21:ADMR:0107", encounter_num) for encounter_num in range(3)),
        billed("P21:ADMR:0107", 3, start=None),
    )
    cohort_df = make_cohort(spark, (0, 1), (0, 2), (1, 1), (2, 1), (3, 1))
    columns = ["aufnahmegrund", "fallzusammenführung", "fallzusammenführung_grund"]
    expected = [
        (0, "0107", "Y", None),
        (1, "0107", "NA", None),
        (2, "0107", None, "OG"),
    ]
    assert_same_rows(details.inpatient_cases(cohort_df, facts_df, columns), expected)
    assert len(details.inpatient_cases(cohort_df, facts_df).columns) == 18


def test_department_stays_use_base_row_timestamps(spark):
    facts_df = facts(
        spark,
        billed("P21:DEP:CC", text="3600", end="2023-06-03"),
        billed("P21:DEP:CC", modifier="ward", start="2023-06-02"),
        billed("P21:DEP", instance=2),
        billed("P21:DEP", instance=3, start=None),
    )
    expected = [
        (1, "3600", at(NOON), at("2023-06-03"), "Y"),
        (1, None, at(NOON), None, "N"),
    ]
    assert_same_rows(
        details.department_stays(make_cohort(spark, (1, 1)), facts_df), expected
    )


def test_procedures_in_same_instance_share_date_and_version_but_not_laterality(spark):
    facts_df = facts(
        spark,
        billed("OPS:5-470", start="2023-06-02"),
        billed("OPS:8-930"),
        billed("OPS:8-930", modifier="cdVersion", number=2023, start="2024-01-01"),
        billed("OPS:5-470", modifier="localisation", text="R"),
    )
    date_and_version = (at("2023-06-02"), Decimal(2023))
    expected = [
        (1, "5-470", *date_and_version, "R"),
        (1, "8-930", *date_and_version, None),
    ]
    assert_same_rows(
        details.inpatient_procedures(make_cohort(spark, (1, 1)), facts_df), expected
    )
