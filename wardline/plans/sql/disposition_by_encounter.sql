-- Where the patient went, for every encounter that says so.
-- uses: ranked_facts
SELECT encounter_num, arg_min(coalesce(MAP {
        'EDREC:TRANSFER:1': 'Aufnahme in Funktionsbereich',
        'EDREC:TRANSFER:2': 'Verlegung extern in Funktionsbereich',
        'EDREC:TRANSFER:3': 'Aufnahme auf Ueberwachungsstation',
        'EDREC:TRANSFER:4': 'Verlegung extern auf Ueberwachungsstation',
        'EDREC:TRANSFER:5': 'Aufnahme auf Normalstation',
        'EDREC:TRANSFER:6': 'Verlegung extern auf Normalstation',
        'EDREC:DISCHARGE:1': 'Tod',
        'EDREC:DISCHARGE:2': 'Entlassung gegen aerztlichen Rat',
        'EDREC:DISCHARGE:3': 'Behandlung durch Pat. abgebrochen',
        'EDREC:DISCHARGE:4': 'Entlassung nach Hause',
        'EDREC:DISCHARGE:5': 'Entlassung zu weiterbehandelnden Arzt',
        'EDREC:DISCHARGE:6': 'kein Arztkontakt',
        'EDREC:DISCHARGE:OTH': 'Sonstige Entlassung'
    }[concept_cd], concept_cd), precedence) AS verbleib
FROM ranked_facts
WHERE modifier_cd = '@'
    AND regexp_matches(concept_cd, 'TRANSFER|DISCHARGE')
    AND concept_cd != 'EDREC:TRANSFER:ZeitpunktVerlegung'
GROUP BY encounter_num
