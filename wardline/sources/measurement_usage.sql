-- How often each measurement or performed examination is recorded for the visits of a period.
WITH per_encounter AS (
    SELECT encounter_num, concept_cd, provider_id, count(*) AS facts, count(nval_num) AS valued
    FROM observation_fact
    WHERE concept_cd LIKE 'LOINC:%' AND concept_cd NOT LIKE '%:NEG'
    GROUP BY encounter_num, concept_cd, provider_id
)
SELECT
    concept_cd,
    provider_id,
    sum(facts) AS fact_rows,
    count(*) AS encounters,
    count_if(valued > 0) AS valued_encounters
FROM per_encounter
JOIN visit_dimension AS visit USING (encounter_num)
WHERE visit.start_date BETWEEN :start AND :end
GROUP BY concept_cd, provider_id
