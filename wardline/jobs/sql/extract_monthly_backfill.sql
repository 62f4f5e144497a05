-- The standard cohort by month of admission.
-- uses: study_cohort, enc_vitals
SELECT
    date_trunc('month', admission_date)::DATE AS admission_month,
    count(*) AS row_count,
    count(DISTINCT encounter_num) AS encounters,
    count(DISTINCT patient_num) AS patients,
    count(kerntemperatur) AS with_temperature
FROM study_cohort JOIN enc_vitals USING (encounter_num)
GROUP BY ALL
