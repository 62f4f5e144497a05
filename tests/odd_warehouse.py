"""A test warehouse covering the edge cases that the schema allows.

All people, pseudonyms and texts are synthetic, and some are deliberately corrupted.
Values are sampled from small pools, so that most rows tie with another in some columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import count, pairwise
from random import Random

from tests.rows import Fact, at, make_fact

ENCOUNTER_IDS = [-(2**63), -7, 0, *range(1, 70), 3_000_001, 10**15, 2**63 - 1]
PATIENT_IDS = [-(2**63), -1, *range(1, 26), 2**63 - 1]
HOT_ENCOUNTER, HOT_PATIENT = 5, 3

# Range and month boundaries, leap days, and hours that daylight saving time skips or repeats.
_TIMESTAMPS = [at(text) for text in """
        2021-12-31T23:59:59.999999 2022-01-01 2022-03-27T01:30 2022-03-27T02:00 2022-03-27T02:30
        2022-03-27T03:15 2022-10-30T02:30 2022-12-31T23:59:59.999999 2023-01-01 2023-02-28T12:00
        2023-03-01 2023-03-26T02:30 2023-03-27T02:30 2023-03-29T02:30 2023-06-30T23:59:59.999999
        2023-07-01 2024-02-29T12:00 2024-07-01 2024-12-31 2024-12-31T00:00:00.000001
    """.split()]
_BIRTH_DATES = """
    1900-01-01 1923-03-01 1960-05-05 1990-03-27T03:00 1992-02-29 2004-02-29 2004-03-27T02:45
    2005-03-01 2016-06-01 2030-01-01
""".split()
_DURATIONS = [
    timedelta(hours=hours) for hours in (-1, 0, 0.25, 1, 4, 5.5, 24, 168, 169)
]
_NUMBERS = "-0.5 0 2.5 37.99999 38 39.1 1960 1990 2023 1234567890123.45678".split()
_TEXTS = [
    *(
        "",
        " ",
        "0",
        "01234",
        "01299 ",
        "HD",
        "HD",
        "ND",
        "ICD10GM:",
        "ICD10GM:I10.01",
        "0100",
    ),
    *(
        'it\'s "quoted"\nand broken',
        "Übelkeit",
        "～",
        "\U0001f912\U0001f912ab",
        "x" * 12_000,
    ),
]
_UNITS = ["Cel", "Cel", "C", "Celsius", "cel", "°C", "Cel ", ""]


def _expand_suffixes(prefix: str, suffixes: str) -> list[str]:
    """Append each whitespace-separated suffix to the prefix; ``~`` denotes the empty suffix."""
    return [prefix + suffix.strip("~") for suffix in suffixes.split()]


_DIAGNOSES = _expand_suffixes(
    "ICD10GM:", "~ I10.01 I10.9 I11.91 R03.0 J1 J18.9 S72.01 Z\\9 K35_ Ä01"
)
_VITALS = _expand_suffixes(
    "LOINC:", "9279-1 20564-1 8480-6 8867-4 8329-5 8329-5 8329-5 72514-3"
)
_EXAMINATIONS = """
    26436-6 18767-4 50556-0 34534-8 25061-3 42148-7 24725-4 25045-6 46305-9 38008-9 30745-4 28561-9
    37637-6 43468-8 25056-3
""".split()
_PATHOGENS = _expand_suffixes("EDREC:PATHOGENE:", "AMRO MRSA 3MRGN 4MRGN VRE OTH")
_REFERRALS = _expand_suffixes(
    "EDREC:REFERRAL", "~ :VAP :KVNPIK :KVNDAK :RD :NA :KLINV :NPHYS :OTH _X"
)

# Each entry is (sampling weight, default provider, codes, modifiers).
_CODE_FAMILIES = [
    (
        1,
        "@",
        ["EDREC:Fallkennzeichen", "EDREC:Fall", " edrec:fallnummer"],
        "@ secondary",
    ),
    (3, "@", _expand_suffixes("EDREC:", "KKNAME IKNR ZIPCODE"), "@ secondary other"),
    (2, "P21", _expand_suffixes("EDREC:", "IKNR ZIPCODE"), "@ secondary"),
    (1, "@", _REFERRALS, "@"),
    (1, "@", _expand_suffixes("EDREC:TRANSPORT", "~ :1 :2 :3 :4 :NA :OTH _1"), "@"),
    (
        4,
        "@",
        _expand_suffixes("CEDIS", "~ :003 :999 :001 : 30:003 30:UNK"),
        "@ @ @ originalText",
    ),
    (1, "@", _expand_suffixes("75322-8", "~ :UNK :OTH"), "@"),
    (2, "@", _expand_suffixes("EDREC:", "COMPLAINT SYMPTOMDURATION"), "@"),
    (4, "@", "MTS MTS:1 MTS:2 ESI:3 ESI:4 ESI5 mts:1".split(), "@ effectiveTimeLow"),
    (1, "@", _expand_suffixes("EDREC:ASSESSMENT", "~ :5"), "@ effectiveTimeLow"),
    (10, "@", _VITALS, "@ @ @ method"),
    (
        3,
        "@",
        [
            *_expand_suffixes("LOINC:", "9269-2 9267-6 9270-0 9268-4 75859-9"),
            "RANKIN:2",
        ],
        "@",
    ),
    (
        2,
        "@",
        _expand_suffixes("EDREC:SPPL:", "D M C UNK ~ B"),
        "@ EDREC:TSITE:R EDREC:TSITE:L",
    ),
    (
        2,
        "@",
        _expand_suffixes("EDREC:RPPL:", "B D A UNK M"),
        "@ EDREC:TSITE:R EDREC:TSITE:L",
    ),
    (1, "@", _expand_suffixes("EDREC:ISOLATION", "~ : :ISO :RISO :ISO:NEG :X"), "@"),
    (1, "@", _expand_suffixes("EDREC:ISOREASON:", "U80 A09.9 A16.9 G03.9 OTH X"), "@"),
    *(
        (1, "@", _expand_suffixes(prefix, "~ :CONF :PB :SUSP :NEG X"), "@")
        for prefix in _PATHOGENS
    ),
    *(
        (0.5, "@", _expand_suffixes(f"LOINC:{code}", "~ :NEG :PB"), "@")
        for code in _EXAMINATIONS
    ),
    (
        2,
        "@",
        _expand_suffixes("EDREC:TRANSFER:", "1 2 3 4 5 6 ZeitpunktVerlegung"),
        "@",
    ),
    (
        1,
        "@",
        [*_expand_suffixes("EDREC:DISCHARGE:", "1 2 3 4 5 6 OTH"), "LOCAL:DISCHARGE"],
        "@",
    ),
    (
        2,
        "@",
        _expand_suffixes("EDREC:", "PHYSENCOUNTER ZeitpunktErsterArztkontakt"),
        "@ timeLow timeLow",
    ),
    (
        2,
        "@",
        _expand_suffixes("EDREC:", "STARTTHERAPY ZeitpunktTherapiebeginn"),
        "@ effectiveTimeLow",
    ),
    (
        12,
        "@",
        _DIAGNOSES,
        "@ @ @ EDREC:DIAG:F EDREC:DIAG:G EDREC:DIAG:V EDREC:DIAG: originalText",
    ),
    (
        16,
        "P21",
        _DIAGNOSES,
        "@ @ @ diagType diagType sdFrom cdVersion certainty localisation",
    ),
    (
        8,
        "P21",
        _expand_suffixes("OPS", "~ : :5-470 :8-930 _5-470"),
        "@ @ cdVersion localisation",
    ),
    (5, "P21", _expand_suffixes("P21:DEP", "~ :CC _CC :CCU"), "@ @ ward"),
    (2, "P21", _expand_suffixes("P21:ADMR", "~ :0101 :0107"), "@ @ note"),
    (
        5,
        "P21",
        _expand_suffixes(
            "P21:", "ADMC:N DISR:019 DISR:079 SEX:m MERGE:J MERGE:JA MERGE:OG"
        ),
        "@ x",
    ),
    (
        4,
        "P21",
        [*_expand_suffixes("P21:", "DCC DV PREADM POSTDIS"), "LOINC:80904-6"],
        "@ @ birthMonth",
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = Random(seed)
    facts = list(_facts(rng))
    rng.shuffle(facts)
    return {
        "observation_fact": facts,
        "patient_dimension": [
            (
                patient_id,
                at(_random_choice_or_null(rng, _BIRTH_DATES)),
                _random_choice_or_null(rng, ["M", "F", "f", "", "F "]),
            )
            for patient_id in PATIENT_IDS
            if patient_id != 25
        ],
        "visit_dimension": list(_generate_visits(rng)),
        "patient_mapping": list(_generate_patient_pseudonyms(rng)),
        "encounter_mapping": [
            (e, f"E{e}{suffix}") for e in ENCOUNTER_IDS[:60] for suffix in "aab"
        ],
        "optinout_patients": list(_generate_consent_register()),
        "concept_hierarchy": list(_generate_code_hierarchy()),
        "extract_requests": list(_generate_requests()),
        "model_nodes": list(_generate_model_nodes(rng)),
    }


def _random_choice_or_null(rng: Random, pool: list):
    return None if rng.random() < 0.12 else rng.choice(pool)


def _get_patient_id(encounter: int) -> int:
    return (
        HOT_PATIENT if encounter % 3 == 2 else PATIENT_IDS[encounter % len(PATIENT_IDS)]
    )


def _facts(rng: Random) -> Iterator[Fact]:
    weights = [weight for weight, *_ in _CODE_FAMILIES]
    for encounter in (e for e in ENCOUNTER_IDS if e != 68):
        is_hot = encounter == HOT_ENCOUNTER
        timestamps = (
            [*_TIMESTAMPS, datetime(203, 5, 1)]
            if is_hot
            else rng.sample(_TIMESTAMPS, 3)
        )
        patients = [_get_patient_id(encounter)] * 9 + [rng.choice(PATIENT_IDS)] * (
            encounter % 4 == 1
        )
        families = rng.choices(_CODE_FAMILIES, weights, k=3090 if is_hot else 90)
        for _, provider, codes, modifiers in families:
            row = make_fact(
                rng.choice(codes),
                encounter,
                patient=rng.choice(patients),
                provider=rng.choice([provider] * 12 + ["@", "P21", ""]),
                modifier=rng.choice(modifiers.split()),
                instance=rng.choice([1, 1, 2]),
                start=_random_choice_or_null(rng, timestamps),
                end=rng.choice([None, *timestamps]),
                number=_random_choice_or_null(rng, _NUMBERS),
                text=_random_choice_or_null(rng, _TEXTS),
                unit=_random_choice_or_null(rng, _UNITS),
                imported=_random_choice_or_null(rng, _TIMESTAMPS),
            )
            if "Fall" in row.concept_cd:
                row = row._replace(
                    tval_char=_random_choice_or_null(rng, [f"B{encounter}"])
                )
            yield row
            duplicates = [
                row,
                row._replace(import_date=_random_choice_or_null(rng, _TIMESTAMPS)),
                row._replace(nval_num=None, tval_char=None, end_date=None),
                row._replace(tval_char=rng.choice(_TEXTS)),
            ]
            yield from (duplicate for duplicate in duplicates if rng.random() < 0.06)


def _generate_visits(rng: Random) -> Iterator[tuple]:
    for encounter in (e for e in ENCOUNTER_IDS if e != 69):
        start = (
            _TIMESTAMPS[9]
            if encounter == HOT_ENCOUNTER
            else _random_choice_or_null(rng, _TIMESTAMPS)
        )
        duration = _random_choice_or_null(rng, _DURATIONS)
        end = None if duration is None else (start or _TIMESTAMPS[0]) + duration
        site = _random_choice_or_null(rng, ["ED01", "ED02", "", "e"])
        yield encounter, _get_patient_id(encounter), start, end, site


def _generate_patient_pseudonyms(rng: Random) -> Iterator[tuple]:
    yield from (
        (patient_id, f"P{patient_id}")
        for patient_id in PATIENT_IDS * 2
        if patient_id != 4
    )
    yield from [(7, "alias"), (15, "alias"), (15, "second alias"), (22, "second alias")]
    chain = rng.sample(range(100, 170), 70)
    for members, name in ((chain, "chain"), ([200, 204, 202, 201, 203, 200], "ring")):
        for edge_index, pair in enumerate(pairwise(members)):
            yield from ((patient_id, f"{name}{edge_index}") for patient_id in pair)
    yield from (
        (n, f"loop{(n + offset) % 4}") for n in range(300, 304) for offset in (0, 1)
    )
    yield from (
        (patient_id, "placeholder") for patient_id in (chain[40], *range(400, 430))
    )


def _generate_consent_register() -> Iterator[tuple]:
    early = at("2022-12-31T23:59:59")
    late = at("2023-01-01")
    for id_type, prefix, suffix in (
        ("PAT", "P", ""),
        ("ENC", "E", "b"),
        ("BIL", "B", ""),
    ):
        first_id = {"PAT": 7, "ENC": 20, "BIL": 40}[id_type]
        entries = [
            ("EDREC", "O", early),
            ("EDREC", "O", late),
            ("CERT", "I", None),
            ("CERT", "I", at("2024-05-05")),
            ("EDREC", "I", early),
            ("CERT", "O", early),
            ("EDREC", "o", early),
        ]
        for entity_id, (study, flag, entered_at) in enumerate(entries, first_id):
            yield study, flag, id_type, f"{prefix}{entity_id}{suffix}", entered_at
            yield study, flag, id_type, f"{prefix}{entity_id}{suffix}", at("2024-09-09")
    yield "EDREC", "O", "ENC", "P1", early
    yield from (
        ("EDREC", "O", "PAT", name, late)
        for name in ("p2", "chain3", "chain12", "ring1")
    )


def _generate_code_hierarchy() -> Iterator[tuple]:
    ancestor_chain = [f"GROUP:L{level}" for level in range(20)]
    edges = [
        *((code, f"GROUP:{code[8:9]}") for code in _DIAGNOSES),
        *((code, ancestor_chain[0]) for code in _VITALS),
        *pairwise(ancestor_chain),
        *pairwise(["GROUP:I", "GROUP:J", "GROUP:R", "GROUP:I"]),
        (ancestor_chain[2], ancestor_chain[7]),
        ("ICD10GM:I10.01", "GROUP:R"),
        ("MTS:1", "MTS:1"),
        ("Mts:1 ", None),
        ("EDREC:Fallnummer", None),
        ("ICD10GM:ä01", None),
    ]
    return ((code, parent, None) for code, parent in edges if code != "ICD10GM:Ä01")


def _generate_requests() -> Iterator[tuple]:
    patterns = [
        (None, None),
        ([], ["%"]),
        ([None], None),
        (["ICD10GM:I%", "ICD10GM:I%", None, "%.9"], ["CEDIS%:0__", "%UNK"]),
        (["ICD10GM:Z\\9", "ICD10GM:_01"], []),
        (["icd10gm:%", "CEDIS%", "ICD10GM:\\", ""], None),
        (["ICD10GM:I10.01", "ICD10GM:I10.0"], ["_EDIS:003", "ICD10GM:%"]),
    ]
    for request_id, (diagnoses, complaints) in enumerate(patterns):
        min_age = [None, 18, 65][request_id % 3]
        yield request_id, date(2022, 1, 1), date(
            2024, 12, 31
        ), min_age, diagnoses, complaints
    yield 50, date(2024, 1, 1), date(2023, 1, 1), None, None, None
    yield 51, date(2023, 3, 1), date(2023, 3, 1), 0, None, None
    yield 52, date(1900, 1, 1), date(2999, 12, 31), -5, None, None


def _generate_model_nodes(rng: Random) -> Iterator[tuple]:
    node_ids = count(1)

    def generate_subtree(
        model: str, tree: int, node: int, depth: int
    ) -> Iterator[tuple]:
        if depth == 0:
            yield node, model, tree, None, None, None, None, None, rng.randint(
                -4, 4
            ) / 8
            return
        left, right = next(node_ids), next(node_ids)
        feature = rng.choice(
            ["kerntemperatur", "herzfrequenz", "saettigung", "not_a_vital"]
        )
        threshold = rng.choice([0.0, 2.5, 38.0])
        missing_left = rng.random() < 0.5
        yield node, model, tree, feature, threshold, missing_left, left, right, None
        yield from generate_subtree(model, tree, left, depth - 1)
        yield from generate_subtree(model, tree, right, rng.randrange(depth))

    for model, depths in (("flat", [0]), ("deep", [0, 1, 3, 7])):
        for tree, depth in enumerate(depths):
            yield from generate_subtree(model, tree, next(node_ids), depth)
