-- The cohort's emergency diagnoses.
-- uses: study_cohort
WITH fact AS (
    FROM observation_fact SEMI JOIN study_cohort USING (encounter_num)
    WHERE provider_id = '@' AND concept_cd ^@ 'ICD10GM:'
), diagnosis AS (
    SELECT DISTINCT encounter_num, instance_num, concept_cd FROM fact WHERE modifier_cd = '@'
)
SELECT
    encounter_num,
    concept_cd[9:] AS icd_code,
    if(bool_or(modifier_cd = 'EDREC:DIAG:F'), 'f', NULL) AS diagnose_fuehrend,
    first(modifier_cd[12:] ORDER BY start_date DESC NULLS LAST, modifier_cd DESC)
        FILTER (modifier_cd ^@ 'EDREC:DIAG:' AND modifier_cd != 'EDREC:DIAG:F') AS diagnose_zusatz
FROM diagnosis JOIN fact USING (encounter_num, instance_num, concept_cd)
GROUP BY encounter_num, instance_num, concept_cd
