-- The exact numbers of facts, encounters and patients per code.
SELECT
    concept_cd,
    count(*) AS fact_rows,
    count(DISTINCT encounter_num) AS encounters,
    count(DISTINCT patient_num) AS patients
FROM observation_fact
GROUP BY concept_cd
