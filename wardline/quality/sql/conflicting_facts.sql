-- The encounters with several codes for one feature.
WITH stated AS (
    SELECT encounter_num, concept_cd, start_date, CASE
            WHEN regexp_matches(concept_cd, '^(CEDIS|75322-8)') THEN 'cedis'
            WHEN regexp_matches(concept_cd, '^(MTS|ESI|EDREC:ASSESSMENT)') THEN 'triage'
            WHEN concept_cd ^@ 'EDREC:TRANSPORT' THEN 'transport'
            WHEN concept_cd ^@ 'EDREC:REFERRAL' THEN 'zuweisung'
            WHEN concept_cd ^@ 'EDREC:ISOLATION:' THEN 'isolation_status'
        END AS feature
    FROM observation_fact
    WHERE modifier_cd = '@' AND feature IS NOT NULL
)
SELECT
    encounter_num,
    feature,
    count(*) AS fact_rows,
    count(DISTINCT concept_cd) AS distinct_codes,
    count(DISTINCT concept_cd) FILTER (recency = 1) > 1 AS tied_in_time
FROM (
    SELECT *, rank() OVER (PARTITION BY encounter_num, feature ORDER BY start_date DESC NULLS LAST)
        AS recency
    FROM stated
)
GROUP BY ALL
HAVING distinct_codes > 1
