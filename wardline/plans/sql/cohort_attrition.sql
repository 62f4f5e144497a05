-- The distinct encounters left after each criterion.
-- uses: cohort_base, cohort_criteria_flags
WITH fate AS (
    SELECT
        encounter_num AS ed,
        if(p21_aufnahmedatum IS NULL, NULL, encounter_num) AS p21,
        list_position(['consent', 'age', 'diagnosis', 'complaint', 'code_list', 'none'],
            coalesce(removed_by, 'none')) AS leaves_at
    FROM cohort_base JOIN cohort_criteria_flags USING (encounter_num, patient_num)
)
SELECT
    count(DISTINCT ed) AS total_ed_cases,
    count(DISTINCT p21)::INTEGER AS total_p21_cases,
    count(DISTINCT ed) FILTER (leaves_at > 1)::INTEGER AS valid_ed_cases,
    count(DISTINCT p21) FILTER (leaves_at > 1)::INTEGER AS valid_p21_cases,
    count(DISTINCT ed) FILTER (leaves_at > 2)::INTEGER AS filtered_ed_cases_age,
    count(DISTINCT p21) FILTER (leaves_at > 2)::INTEGER AS filtered_p21_cases_age,
    count(DISTINCT ed) FILTER (leaves_at > 3)::INTEGER AS filtered_ed_cases_diagnoses,
    count(DISTINCT p21) FILTER (leaves_at > 3)::INTEGER AS filtered_p21_cases_diagnoses,
    count(DISTINCT ed) FILTER (leaves_at > 4)::INTEGER AS filtered_ed_cases_cedis,
    count(DISTINCT p21) FILTER (leaves_at > 4)::INTEGER AS filtered_p21_cases_cedis,
    count(DISTINCT ed) FILTER (leaves_at > 5)::INTEGER AS filtered_ed_cases_cedis_icd
FROM fate
