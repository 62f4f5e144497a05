-- Pupil findings of every visit.
-- uses: visit_facts
WITH finding AS (
    SELECT encounter_num, precedence, concept_cd[:11] || modifier_cd AS kind, coalesce(MAP {
            'SPPL:D': 'weit', 'SPPL:M': 'mittel', 'SPPL:C': 'eng', 'SPPL:UNK': 'unbekannt',
            'RPPL:B': 'prompt', 'RPPL:D': 'traege', 'RPPL:A': 'keine', 'RPPL:UNK': 'unbekannt'
        }[concept_cd[7:]], concept_cd[12:]) AS label
    FROM visit_facts
)
SELECT
    encounter_num,
    arg_min(label, precedence) FILTER (kind = 'EDREC:SPPL:EDREC:TSITE:R') AS pupillenweite_rechts,
    arg_min(label, precedence) FILTER (kind = 'EDREC:SPPL:EDREC:TSITE:L') AS pupillenweite_links,
    arg_min(label, precedence) FILTER (kind = 'EDREC:RPPL:EDREC:TSITE:R')
        AS pupillenreaktion_rechts,
    arg_min(label, precedence) FILTER (kind = 'EDREC:RPPL:EDREC:TSITE:L') AS pupillenreaktion_links
FROM finding
GROUP BY encounter_num
