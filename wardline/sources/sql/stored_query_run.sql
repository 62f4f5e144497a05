-- The use of LOINC codes in the standard study's range.
SELECT
    concept_cd,
    provider_id,
    count(*) AS fact_rows,
    count(DISTINCT encounter_num) AS encounters,
    count(DISTINCT encounter_num) FILTER (nval_num IS NOT NULL) AS valued_encounters
FROM observation_fact JOIN visit_dimension v USING (encounter_num)
WHERE starts_with(concept_cd, 'LOINC:') AND NOT ends_with(concept_cd, ':NEG')
    AND v.start_date >= TIMESTAMP '2022-01-01' AND v.start_date <= TIMESTAMP '2024-12-31'
GROUP BY ALL
