-- Outcomes by triage system and level, with subtotals.
-- uses: study_cohort, enc_triage, inpatient_cases, department_stays, inpatient_procedures
WITH outcome AS (
    SELECT
        coalesce(triagesystem, '(missing)') AS scale,
        coalesce(triage, '(missing)') AS level,
        aufnahmedatum IS NOT NULL AS was_admitted,
        encounter_num IN (SELECT encounter_num FROM department_stays WHERE intensivbett = 'Y')
            AS was_intensive,
        encounter_num IN (SELECT encounter_num FROM inpatient_procedures) AS had_procedure,
        (epoch_us(entlassung_ts) - epoch_us(aufnahmedatum)) / 86400e6 AS days
    FROM enc_triage
    SEMI JOIN study_cohort USING (encounter_num)
    LEFT JOIN inpatient_cases USING (encounter_num)
)
SELECT
    coalesce(scale, '(all)') AS triagesystem,
    coalesce(level, '(all)') AS triage,
    count(*) AS encounters,
    count(*) FILTER (was_admitted) AS admitted,
    count(*) FILTER (was_intensive) AS intensive,
    count(*) FILTER (had_procedure) AS with_procedure,
    avg(days) FILTER (days >= 0) AS mean_stay_days
FROM outcome
GROUP BY ROLLUP (scale, level)
