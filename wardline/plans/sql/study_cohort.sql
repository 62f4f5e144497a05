-- The candidates that no criterion removes.
-- uses: cohort_base, cohort_criteria_flags
SELECT cohort_base.*
FROM cohort_base JOIN cohort_criteria_flags USING (encounter_num, patient_num)
WHERE removed_by IS NULL
