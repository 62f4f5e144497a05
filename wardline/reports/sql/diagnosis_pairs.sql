-- The billed diagnosis categories that at least three encounters share.
WITH billed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS own_encounters
    FROM (
        SELECT DISTINCT encounter_num, concept_cd[9:11] AS category FROM observation_fact
        WHERE concept_cd LIKE 'ICD10GM:_%' AND provider_id = 'P21' AND modifier_cd = '@'
    )
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS encounters,
    count(*) * (SELECT count(DISTINCT encounter_num) FROM billed)
        / (a.own_encounters * b.own_encounters) AS lift
FROM billed a JOIN billed b ON a.encounter_num = b.encounter_num AND a.category < b.category
GROUP BY a.category, b.category, a.own_encounters, b.own_encounters
HAVING count(*) >= 3
