-- Each candidate's verdict under every criterion.
-- uses: cohort_base, consent_exclusions, criterion_facts
WITH judged AS (
    SELECT
        encounter_num,
        patient_num,
        NOT EXISTS (
            FROM consent_exclusions x
            WHERE x.encounter_num = b.encounter_num AND x.patient_num = b.patient_num
        ) AS passes_consent,
        coalesce(age_in_years >= 18, true) AS passes_age,
        encounter_num IN (SELECT encounter_num FROM criterion_facts WHERE diagnosis)
            AS passes_diagnosis,
        encounter_num IN (SELECT encounter_num FROM criterion_facts WHERE complaint)
            AS passes_complaint,
        encounter_num IN (SELECT encounter_num FROM criterion_facts WHERE code_list)
            AS passes_code_list
    FROM cohort_base b
)
SELECT *, CASE false
        WHEN passes_consent THEN 'consent'
        WHEN passes_age THEN 'age'
        WHEN passes_diagnosis THEN 'diagnosis'
        WHEN passes_complaint THEN 'complaint'
        WHEN passes_code_list THEN 'code_list'
    END AS removed_by
FROM judged
