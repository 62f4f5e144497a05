"""Feature columns derived from an encounter's inpatient billing record."""

from __future__ import annotations

from wardline.catalogue import codes
from wardline.operators.pivot import Feature
from wardline.operators.selectors import ANY, BASE_ROW, FactSelector, coded


def _billing_selector(
    code: str, modifier: str | None = ANY, except_code: str | None = None
) -> FactSelector:
    return coded(
        code,
        provider=codes.BILLING_PROVIDER,
        modifier=modifier,
        except_code=except_code,
    )


_DISCHARGE = _billing_selector("P21:DISR%")
_CASE_MERGED = _billing_selector("P21:MERGE:J%")
_MERGE_REASON = _billing_selector("P21:MERGE%", except_code="P21:MERGE:J%")
_PRE_ADMISSION = _billing_selector("P21:PREADM%")
_POST_DISCHARGE = _billing_selector("P21:POSTDIS%")

CASE_FEATURES = {
    feature.name: feature
    for feature in (
        Feature("iknr", _billing_selector("EDREC:IKNR"), "tval_char"),
        Feature(
            "geburtsjahr", _billing_selector("LOINC:80904-6", BASE_ROW), "nval_num"
        ),
        Feature("geschlecht", _billing_selector("P21:SEX%"), "substr(concept_cd, 9)"),
        Feature("zipcode", _billing_selector("EDREC:ZIPCODE"), "tval_char"),
        Feature("aufnahmedatum", codes.INPATIENT_ADMISSION, "start_date"),
        Feature("aufnahmegrund", codes.INPATIENT_ADMISSION, "substr(concept_cd, 10)"),
        Feature(
            "aufnahmeanlass", _billing_selector("P21:ADMC%"), "substr(concept_cd, 10)"
        ),
        Feature("fallzusammenführung_grund", _MERGE_REASON, "substr(concept_cd, 11)"),
        Feature(
            "fallzusammenführung",
            _CASE_MERGED,
            "if(concept_cd = 'P21:MERGE:J', 'Y', 'NA')",
        ),
        Feature("verweildauer_intensiv", _billing_selector("P21:DCC%"), "nval_num"),
        Feature("entlassung_ts", _DISCHARGE, "start_date"),
        Feature("entlassungsgrund", _DISCHARGE, "substr(concept_cd, 10)"),
        Feature("beatmungsstunden", _billing_selector("P21:DV%"), "nval_num"),
        Feature("behandlungsbeginn_vorstationär_ts", _PRE_ADMISSION, "start_date"),
        Feature("behandlungstage_vorstationär", _PRE_ADMISSION, "nval_num"),
        Feature("behandlungsende_nachstationär_ts", _POST_DISCHARGE, "start_date"),
        Feature("behandlungstage_nachstationär", _POST_DISCHARGE, "nval_num"),
    )
}
"""Inpatient case features keyed by name, in output column order."""

ADMISSION_TIME = CASE_FEATURES["aufnahmedatum"].named("p21_aufnahmedatum")
"""The admission timestamp that links an emergency encounter to its inpatient case."""

DIAGNOSIS_QUALIFIERS = tuple(
    Feature(name, _billing_selector(codes.DIAGNOSIS_CODE_PATTERN, modifier), value_expr)
    for name, modifier, value_expr in (
        ("diagnoseart", "diagType", "tval_char"),
        ("main_diagnosis", "sdFrom", "tval_char"),
        ("icd_version", "cdVersion", "nval_num"),
        ("icd_diagnosesicherheit", "certainty", "tval_char"),
        ("icd_lokalisierung", "localisation", "tval_char"),
    )
)

STAY_FEATURES = tuple(
    Feature(name, codes.DEPARTMENT_STAY.with_qualifiers, value_expr)
    for name, value_expr in (
        ("fab_aufnahmedatum", "start_date"),
        ("fab_entlassungsdatum", "end_date"),
        ("intensivbett", "if(substr(concept_cd, 9) = 'CC', 'Y', 'N')"),
    )
)

PROCEDURE_FEATURES = (
    Feature("ops_datum", codes.PROCEDURE, "start_date"),
    Feature("ops_version", _billing_selector("OPS%", "cdVersion"), "nval_num"),
)
PROCEDURE_SIDE = Feature(
    "ops_lokalisation", _billing_selector("OPS:%", "localisation"), "tval_char"
)
