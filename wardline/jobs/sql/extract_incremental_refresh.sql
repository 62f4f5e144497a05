-- The refreshed encounter table, rebuilt from all facts at once.
-- uses: ranked_facts, triage_by_encounter, disposition_by_encounter
WITH rebuilt AS (
    SELECT
        encounter_num,
        first(nval_num ORDER BY precedence, nval_num DESC)
            FILTER (concept_cd = 'LOINC:8329-5' AND modifier_cd = '@') AS kerntemperatur,
        first(start_date ORDER BY precedence)
            FILTER (concept_cd ^@ 'P21:ADMR' AND provider_id = 'P21') AS p21_aufnahmedatum,
        min(number) AS first_load,
        max(number) AS last_load
    FROM (
        SELECT *, CASE
                WHEN import_date >= TIMESTAMP '2024-07-01' THEN 3
                WHEN import_date >= TIMESTAMP '2023-07-01' THEN 2
                ELSE 1
            END AS number
        FROM ranked_facts
    )
    GROUP BY encounter_num
)
SELECT encounter_num, triage, kerntemperatur, verbleib, p21_aufnahmedatum, first_load, last_load
FROM rebuilt
LEFT JOIN triage_by_encounter USING (encounter_num)
LEFT JOIN disposition_by_encounter USING (encounter_num)
