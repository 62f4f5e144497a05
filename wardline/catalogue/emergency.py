"""Feature columns derived from an encounter's emergency record.

Some code prefixes vary by site, but the released tables use the same substring offset for all
variants. ``CEDIS:003`` therefore yields ``3`` while ``CEDIS30:003`` yields ``003``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from wardline.catalogue import codes, labels
from wardline.catalogue.choices import validate_choices
from wardline.functions.text import decode, decode_by_pattern
from wardline.operators.pivot import Feature
from wardline.operators.selectors import ANY, FactSelector, coded


def _registration_selector(code: str) -> FactSelector:
    return coded(code, provider=codes.EMERGENCY_PROVIDER, modifier=ANY)


def _numeric_feature(name: str, code: str) -> Feature:
    return Feature(name, coded(code), "nval_num")


def _labelled_feature(
    name: str, prefix: str, suffix_labels: Mapping[str, str], separator: str = ""
) -> Feature:
    """Build a feature that maps codes with ``prefix`` to labels, leaving unmapped codes as is."""
    return Feature(
        name,
        coded(f"{prefix}%"),
        decode("concept_cd", suffix_labels, prefix=prefix + separator),
    )


def _build_eye_features(
    name: str, pattern: str, finding_labels: Mapping[str, str]
) -> Iterator[Feature]:
    for side, modifier in (("rechts", "EDREC:TSITE:R"), ("links", "EDREC:TSITE:L")):
        finding_expr = decode("substr(concept_cd, 12)", finding_labels)
        yield Feature(f"{name}_{side}", coded(pattern, modifier=modifier), finding_expr)


def _build_examination_features() -> Iterator[Feature]:
    for name, loinc_code, label in labels.EXAMINATIONS:
        suffix_labels = {
            suffix: f"{label} {status}"
            for suffix, status in labels.EXAMINATION_STATUS.items()
        }
        status_feature = _labelled_feature(name, f"LOINC:{loinc_code}", suffix_labels)
        yield status_feature
        yield Feature(f"{name}_ts", status_feature.facts, "start_date")


def _process_time_feature(name: str, *step_codes: str, modifier: str) -> Feature:
    return Feature(name, coded(*step_codes, modifier=modifier), "start_date")


INSURER_AND_POSTCODE = (
    Feature("kkname", _registration_selector("EDREC:KKNAME"), "tval_char"),
    Feature("iknr", _registration_selector("EDREC:IKNR"), "tval_char"),
    Feature("plz", _registration_selector("EDREC:ZIPCODE"), "tval_char"),
    Feature("plz_kurz", _registration_selector("EDREC:ZIPCODE"), "left(tval_char, 3)"),
)

ARRIVAL = (
    Feature(
        "zuweisung",
        coded("EDREC:REFERRAL%"),
        decode("substr(concept_cd, 16)", labels.REFERRAL),
    ),
    _labelled_feature("transport", "EDREC:TRANSPORT", labels.TRANSPORT, separator=":"),
)

_COMPLAINT_NUMBER = {
    "75322-8:UNK": "'999'",
    "CEDIS30:UNK": "'999'",
    "75322-8%": "substr(concept_cd, 8)",
    "CEDIS%": "substr(concept_cd, 9)",
}
COMPLAINT = (
    Feature(
        "cedis", codes.COMPLAINT, decode_by_pattern("concept_cd", _COMPLAINT_NUMBER)
    ),
    Feature("cedis_text", coded("EDREC:COMPLAINT"), "tval_char"),
    _numeric_feature("symptom_dauer", "EDREC:SYMPTOMDURATION"),
)

_TRIAGE_LEVEL = {
    "MTS:%": "substr(concept_cd, 5)",
    "ESI:%": "substr(concept_cd, 5)",
    "EDREC:ASSESSMENT%": "substr(concept_cd, 18)",
}
_TRIAGE_SYSTEM = {"MTS:%": "'MTS'", "ESI:%": "'ESI'", "EDREC:ASSESSMENT": "'Anderes'"}
TRIAGE = (
    Feature("triage", codes.TRIAGE, decode_by_pattern("concept_cd", _TRIAGE_LEVEL)),
    Feature(
        "triagesystem", codes.TRIAGE, decode_by_pattern("concept_cd", _TRIAGE_SYSTEM)
    ),
)

VITALS = tuple(_numeric_feature(name, code) for name, code in codes.VITAL_SIGNS.items())

COMA_SCALE = (
    _numeric_feature("gcs_summe", "LOINC:9269-2"),
    _numeric_feature("gcs_augen", "LOINC:9267-6"),
    _numeric_feature("gcs_verbal", "LOINC:9270-0"),
    _numeric_feature("gcs_motorisch", "LOINC:9268-4"),
)

DISABILITY = (
    Feature(
        "rankin", coded("LOINC:75859-9", "RANKIN:%"), "round(nval_num)::DECIMAL(19, 5)"
    ),
)

PUPILS = (
    *_build_eye_features("pupillenweite", "EDREC:SPPL:%", labels.PUPIL_WIDTH),
    *_build_eye_features("pupillenreaktion", "EDREC:RPPL:%", labels.PUPIL_REACTION),
)

ISOLATION = (
    _labelled_feature("isolation_status", "EDREC:ISOLATION:", labels.ISOLATION),
    _labelled_feature("isolation_grund", "EDREC:ISOREASON:", labels.ISOLATION_REASON),
)

PATHOGENS = tuple(
    _labelled_feature(name, f"EDREC:PATHOGENE:{prefix}", suffix_labels)
    for name, prefix, suffix_labels in labels.PATHOGENS
)

EXAMINATIONS = tuple(_build_examination_features())

DISPOSITION = (
    Feature(
        "verbleib",
        coded(
            "%TRANSFER%", "%DISCHARGE%", except_code="EDREC:TRANSFER:ZeitpunktVerlegung"
        ),
        decode("concept_cd", labels.DISPOSITION, prefix="EDREC:"),
    ),
)

PROCESS_TIMES = (
    _process_time_feature(
        "triage_ts", "MTS%", "ESI%", "EDREC:ASSESSMENT", modifier="effectiveTimeLow"
    ),
    _process_time_feature(
        "start_arztkontakt_ts",
        "EDREC:PHYSENCOUNTER",
        "EDREC:ZeitpunktErsterArztkontakt",
        modifier="timeLow",
    ),
    _process_time_feature(
        "start_therapie_ts",
        "EDREC:STARTTHERAPY",
        "EDREC:ZeitpunktTherapiebeginn",
        modifier="effectiveTimeLow",
    ),
)

FEATURES = {
    feature.name: feature
    for feature in (
        *INSURER_AND_POSTCODE,
        *ARRIVAL,
        *COMPLAINT,
        *TRIAGE,
        *VITALS,
        *COMA_SCALE,
        *PUPILS,
        *DISABILITY,
        *ISOLATION,
        *PATHOGENS,
        *EXAMINATIONS,
        *DISPOSITION,
        *PROCESS_TIMES,
    )
}
"""All features keyed by name, in the column order of the wide encounter table."""


def features(*names: str) -> list[Feature]:
    """Return the named features in the given order."""
    validate_choices("column", names, FEATURES)
    return [FEATURES[name] for name in names]
