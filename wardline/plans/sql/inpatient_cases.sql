-- The cohort's billing records that have an admission date.
-- uses: study_cohort, billing_records
SELECT * FROM billing_records SEMI JOIN study_cohort USING (encounter_num)
WHERE aufnahmedatum IS NOT NULL
