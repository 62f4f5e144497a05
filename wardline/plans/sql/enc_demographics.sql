-- Sex, visit times and age band of every candidate.
-- uses: cohort_base
SELECT
    gender AS geschlecht,
    admission_date AS aufnahme_ts,
    discharge_date AS entlassung_ts,
    patient_num,
    encounter_num,
    CASE
        WHEN years < 0 OR years = 6 THEN years::VARCHAR
        WHEN years <= 5 THEN '0-6'
        WHEN years <= 10 THEN '7-10'
        WHEN years <= 13 THEN '11-13'
        WHEN years <= 17 THEN '14-17'
        WHEN years <= 24 THEN '18-24'
        WHEN years <= 99 THEN format('{}-{}', years // 5 * 5, years // 5 * 5 + 4)
        WHEN years >= 100 THEN '100+'
    END AS altersgruppe
FROM (SELECT *, age_in_years AS years FROM cohort_base)
