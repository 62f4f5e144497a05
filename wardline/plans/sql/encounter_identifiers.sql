-- Every pseudonym of each encounter and patient pair.
WITH pair AS (SELECT DISTINCT encounter_num, patient_num FROM observation_fact)
SELECT encounter_num, patient_num, 'PAT' AS kind, patient_ide AS identifier
FROM pair JOIN patient_mapping USING (patient_num)
UNION
SELECT encounter_num, patient_num, 'ENC', encounter_ide
FROM pair JOIN encounter_mapping USING (encounter_num)
UNION
SELECT encounter_num, pair.patient_num, 'BIL', tval_char
FROM pair JOIN observation_fact USING (encounter_num)
WHERE starts_with(concept_cd, 'EDREC:Fall') AND tval_char IS NOT NULL
