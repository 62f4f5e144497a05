"""The registry's German labels for coded values. Studies rely on these exact spellings."""

from wardline.functions.numbers import Band

# Age bands used in released tables. Age 6 falls outside every band and is reported as a number.
AGE_BANDS = (
    Band(0, 5, "0-6"),
    Band(7, 10, "7-10"),
    Band(11, 13, "11-13"),
    Band(14, 17, "14-17"),
    Band(18, 24, "18-24"),
    Band(25, 29, "25-29"),
    Band(30, 34, "30-34"),
    Band(35, 39, "35-39"),
    Band(40, 44, "40-44"),
    Band(45, 49, "45-49"),
    Band(50, 54, "50-54"),
    Band(55, 59, "55-59"),
    Band(60, 64, "60-64"),
    Band(65, 69, "65-69"),
    Band(70, 74, "70-74"),
    Band(75, 79, "75-79"),
    Band(80, 84, "80-84"),
    Band(85, 89, "85-89"),
    Band(90, 94, "90-94"),
    Band(95, 99, "95-99"),
    Band(100, None, "100+"),
)

# Referral source.
REFERRAL = {
    "VAP": "Vertragsarzt/Praxis",
    "KVNPIK": "KV-Notfallpraxis am Krankenhaus",
    "KVNDAK": "KV-Notdienst ausserhalb des Krankenhauses",
    "RD": "Rettungsdienst",
    "NA": "Notarzt",
    "KLINV": "Klinik/Verlegung",
    "NPHYS": "Zuweisung nicht durch Arzt",
    "OTH": "Andere",
}

# Mode of arrival.
TRANSPORT = {
    "1": "KTW",
    "2": "RTW",
    "3": "NAW/NEF/ITW",
    "4": "RTH/ITH",
    "NA": "Ohne",
    "OTH": "Andere",
}

# Pupil findings.
PUPIL_WIDTH = {"D": "weit", "M": "mittel", "C": "eng", "UNK": "unbekannt"}
PUPIL_REACTION = {"B": "prompt", "D": "traege", "A": "keine", "UNK": "unbekannt"}

# Isolation status and reason.
ISOLATION = {
    "ISO": "Isolation",
    "RISO": "Umkehrisolation",
    "ISO:NEG": "keine Isolation",
}
ISOLATION_REASON = {
    "U80": "multiresistenter Keim",
    "A09.9": "Gastroenteritis",
    "A16.9": "Tuberkulose",
    "G03.9": "Meningitis",
    "OTH": "Andere",
}

# Resistant pathogens: column name, code prefix and labels keyed by code suffix.
PATHOGENS = (
    ("keime", "AMRO", {":NEG": "keine MRE"}),
    (
        "keime_mrsa",
        "MRSA",
        {
            "": "MRSA",
            ":CONF": "MRSA",
            ":PB": "MRSA",
            ":SUSP": "V.a. MRSA",
            ":NEG": "Kein MRSA",
        },
    ),
    (
        "keime_3mrgn",
        "3MRGN",
        {"": "3MRGN", ":CONF": "3MRGN", ":PB": "3MRGN", ":SUSP": "V.a. 3MRGN"},
    ),
    ("keime_4mrgn", "4MRGN", {":CONF": "4MRGN", ":PB": "4MRGN", ":SUSP": "V.a. 4MRGN"}),
    (
        "keime_vre",
        "VRE",
        {"": "VRE", ":CONF": "VRE", ":PB": "VRE", ":SUSP": "V.a. VRE"},
    ),
    (
        "keime_andere",
        "OTH",
        {
            "": "Andere MRE",
            ":CONF": "Andere MRE",
            ":PB": "Andere MRE",
            ":SUSP": "V.a. Andere MRE",
        },
    ),
)

# Laboratory and imaging examinations: column name, LOINC code and label.
EXAMINATIONS = (
    ("labor", "26436-6", "Labor"),
    ("bga", "18767-4", "BGA"),
    ("urinschnelltest", "50556-0", "Urinschnelltest"),
    ("ekg", "34534-8", "EKG"),
    ("sonographie", "25061-3", "Sonographie"),
    ("echo", "42148-7", "Echokardiographie"),
    ("cct", "24725-4", "cCT"),
    ("ct", "25045-6", "CT"),
    ("traumascan", "46305-9", "Traumascan"),
    ("roengten_wirbelsaeule", "38008-9", "Roengten Wirbelsaeule"),
    ("roentgen_thorax", "30745-4", "Roengten Thorax"),
    ("roentgen_becken", "28561-9", "Roengten Becken"),
    ("roentgen_extremitaet", "37637-6", "Roengten Extremität"),
    ("roentgen_sonstiges", "43468-8", "Roengten sonstiges"),
    ("mrt", "25056-3", "mrt"),
)
EXAMINATION_STATUS = {"": "durchgefuehrt", ":NEG": "nicht durchgefuehrt"}

# Patient disposition on leaving the emergency department.
DISPOSITION = {
    "TRANSFER:1": "Aufnahme in Funktionsbereich",
    "TRANSFER:2": "Verlegung extern in Funktionsbereich",
    "TRANSFER:3": "Aufnahme auf Ueberwachungsstation",
    "TRANSFER:4": "Verlegung extern auf Ueberwachungsstation",
    "TRANSFER:5": "Aufnahme auf Normalstation",
    "TRANSFER:6": "Verlegung extern auf Normalstation",
    "DISCHARGE:1": "Tod",
    "DISCHARGE:2": "Entlassung gegen aerztlichen Rat",
    "DISCHARGE:3": "Behandlung durch Pat. abgebrochen",
    "DISCHARGE:4": "Entlassung nach Hause",
    "DISCHARGE:5": "Entlassung zu weiterbehandelnden Arzt",
    "DISCHARGE:6": "kein Arztkontakt",
    "DISCHARGE:OTH": "Sonstige Entlassung",
}
