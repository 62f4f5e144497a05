-- Times of triage, physician contact and therapy of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    max(start_date) FILTER (modifier_cd = 'effectiveTimeLow'
        AND regexp_matches(concept_cd, '^(MTS|ESI|EDREC:ASSESSMENT$)')) AS triage_ts,
    max(start_date) FILTER (modifier_cd = 'timeLow'
        AND concept_cd IN ('EDREC:PHYSENCOUNTER', 'EDREC:ZeitpunktErsterArztkontakt'))
        AS start_arztkontakt_ts,
    max(start_date) FILTER (modifier_cd = 'effectiveTimeLow'
        AND concept_cd IN ('EDREC:STARTTHERAPY', 'EDREC:ZeitpunktTherapiebeginn'))
        AS start_therapie_ts
FROM visit_facts
GROUP BY encounter_num
