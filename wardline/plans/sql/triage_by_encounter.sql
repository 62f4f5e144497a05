-- Triage level and system of every encounter that has them.
-- uses: ranked_facts
SELECT
    encounter_num,
    regexp_replace(code, '(?s)^(MTS:|ESI:|EDREC:ASSESSMENT.?)', '') AS triage,
    CASE
        WHEN code[:4] IN ('MTS:', 'ESI:') THEN code[:3]
        WHEN code = 'EDREC:ASSESSMENT' THEN 'Anderes'
        ELSE code
    END AS triagesystem
FROM (
    SELECT encounter_num, first(concept_cd ORDER BY precedence) AS code
    FROM ranked_facts
    WHERE modifier_cd = '@' AND regexp_matches(concept_cd, '^(MTS|ESI|EDREC:ASSESSMENT)')
    GROUP BY encounter_num
)
