-- The facts and encounters that break each rule.
WITH judged AS (
    SELECT f.encounter_num, list_filter([
            if(v.encounter_num IS NULL, 'no_visit', NULL),
            if(p.patient_num IS NULL, 'no_patient', NULL),
            if(v.patient_num != f.patient_num, 'other_patient', NULL),
            if(f.start_date IS NULL, 'no_start', NULL),
            if(f.end_date < f.start_date, 'ends_before_start', NULL),
            if(bool_or(modifier_cd = '@') OVER same_group, NULL, 'no_base_row'),
            if(row_number() OVER same_content > 1, 'repeated', NULL)
        ], lambda name: name IS NOT NULL) AS broken
    FROM observation_fact f
    LEFT JOIN visit_dimension v ON v.encounter_num = f.encounter_num
    LEFT JOIN patient_dimension p ON p.patient_num = f.patient_num
    WINDOW
        same_group AS (PARTITION BY f.encounter_num, concept_cd, provider_id, instance_num),
        same_content AS (
            PARTITION BY f.encounter_num, f.patient_num, concept_cd, provider_id, modifier_cd,
                instance_num, f.start_date, f.end_date, nval_num, tval_char, units_cd
            ORDER BY import_date
        )
), verdict AS (
    SELECT encounter_num, unnest(if(len(broken) = 0, ['clean'], broken)) AS rule FROM judged
)
SELECT rule, count(encounter_num) AS fact_rows, count(DISTINCT encounter_num) AS encounters
FROM unnest(['no_visit', 'no_patient', 'other_patient', 'no_start', 'ends_before_start',
    'no_base_row', 'repeated', 'clean']) AS rules(rule)
LEFT JOIN verdict USING (rule)
GROUP BY rule
