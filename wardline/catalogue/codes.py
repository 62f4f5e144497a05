"""Concept codes and fact selectors shared across jobs."""

from wardline.functions.text import Sql, all_of, decode, matches
from wardline.operators.selectors import ANY, coded

# Provider IDs distinguish an encounter's emergency record from its inpatient billing record.
EMERGENCY_PROVIDER = "@"
BILLING_PROVIDER = "P21"
RECORD_TYPE: Sql = decode(
    "provider_id",
    {EMERGENCY_PROVIDER: "emergency", BILLING_PROVIDER: "billing"},
    default="'other'",
)

DIAGNOSIS_CODE_PATTERN = "ICD10GM:%"
PRIMARY_DIAGNOSIS = "EDREC:DIAG:F"
INTENSIVE_CARE_STAY = "P21:DEP:CC"

ICD_CODE: Sql = "substr(concept_cd, 9)"
ICD_CATEGORY: Sql = "substr(concept_cd, 9, 3)"

COMPLAINT = coded("CEDIS%", "75322-8%")
TRIAGE = coded("MTS%", "ESI%", "EDREC:ASSESSMENT%")
EMERGENCY_DIAGNOSIS = coded(DIAGNOSIS_CODE_PATTERN, provider=EMERGENCY_PROVIDER)
WARD_ADMISSION = coded(
    "EDREC:TRANSFER:1",
    "EDREC:TRANSFER:3",
    "EDREC:TRANSFER:5",
    provider=EMERGENCY_PROVIDER,
)

BILLING_PSEUDONYM_PREFIX = "EDREC:Fall"
BILLING_PSEUDONYM = coded(f"{BILLING_PSEUDONYM_PREFIX}%", modifier=ANY)
INPATIENT_ADMISSION = coded("P21:ADMR%", provider=BILLING_PROVIDER, modifier=ANY)
BILLED_DIAGNOSIS = coded(DIAGNOSIS_CODE_PATTERN, provider=BILLING_PROVIDER)
DEPARTMENT_STAY = coded("P21:DEP%", provider=BILLING_PROVIDER)
PROCEDURE = coded("OPS%", provider=BILLING_PROVIDER)

# Column name and LOINC code of each vital sign.
VITAL_SIGNS = {
    "atemfrequenz": "LOINC:9279-1",
    "saettigung": "LOINC:20564-1",
    "blutdruck_sys": "LOINC:8480-6",
    "herzfrequenz": "LOINC:8867-4",
    "kerntemperatur": "LOINC:8329-5",
    "schmerzskala": "LOINC:72514-3",
}
VITAL_SIGN = coded(*VITAL_SIGNS.values())

# Accepted Celsius unit codes and the inclusive fever threshold.
CELSIUS_UNITS = ("Cel", "C", "Celsius")
FEVER_THRESHOLD_CELSIUS = 38
IS_CELSIUS_TEMPERATURE: Sql = all_of(
    [
        matches("concept_cd", [VITAL_SIGNS["kerntemperatur"]]),
        matches("units_cd", CELSIUS_UNITS),
    ]
)

# Code lists for the default study: presenting complaints and diagnoses that suggest
# hypertension.
STUDY_COMPLAINTS = (
    "CEDIS:003",
    "CEDIS:004",
    "CEDIS:005",
    "CEDIS:006",
    "CEDIS:007",
    "CEDIS:008",
    "CEDIS:054",
    "CEDIS:107",
    "CEDIS:151",
    "CEDIS:251",
    "CEDIS:257",
    "CEDIS:352",
    "CEDIS:403",
    "CEDIS:404",
    "CEDIS:504",
    "CEDIS:651",
    "CEDIS:866",
    "CEDIS:999",
)
STUDY_DIAGNOSES = (
    "ICD10GM:I10.01",
    "ICD10GM:I10.91",
    "ICD10GM:I11.01",
    "ICD10GM:I11.91",
    "ICD10GM:R03.0",
)

# Consent register entries that prohibit research use, as (study, flag) pairs.
CONSENT_BLOCKING_ENTRIES = (("EDREC", "O"), ("CERT", "I"))
