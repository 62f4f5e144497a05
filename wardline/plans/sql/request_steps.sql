-- Each request's candidates, and whether they are still there after each step.
-- uses: all_candidates, consent_exclusions
WITH diagnosed AS (
    SELECT DISTINCT request_id, encounter_num
    FROM (SELECT request_id, unnest(diagnosis_patterns) AS pattern FROM extract_requests)
    JOIN observation_fact ON concept_cd LIKE pattern
    WHERE starts_with(concept_cd, 'ICD10GM:') AND provider_id = '@' AND modifier_cd = '@'
), complained AS (
    SELECT DISTINCT request_id, encounter_num
    FROM (SELECT request_id, unnest(complaint_patterns) AS pattern FROM extract_requests)
    JOIN observation_fact ON concept_cd LIKE pattern
    WHERE regexp_matches(concept_cd, '^(CEDIS|75322-8)') AND modifier_cd = '@'
)
SELECT
    r.request_id,
    c.encounter_num,
    c.patient_num,
    c.p21_aufnahmedatum,
    x.encounter_num IS NULL AS after_consent,
    after_consent AND coalesce(c.age_in_years >= r.min_age, true) AS after_age,
    after_age AND (coalesce(len(r.diagnosis_patterns), 0) = 0 OR d.request_id IS NOT NULL)
        AS after_diagnosis,
    after_diagnosis AND (coalesce(len(r.complaint_patterns), 0) = 0 OR k.request_id IS NOT NULL)
        AS after_complaint
FROM extract_requests r
JOIN all_candidates c
    ON c.admission_date BETWEEN r.start_date::TIMESTAMP AND r.end_date::TIMESTAMP
LEFT JOIN consent_exclusions x
    ON x.encounter_num = c.encounter_num AND x.patient_num = c.patient_num
LEFT JOIN diagnosed d ON d.request_id = r.request_id AND d.encounter_num = c.encounter_num
LEFT JOIN complained k ON k.request_id = r.request_id AND k.encounter_num = c.encounter_num
