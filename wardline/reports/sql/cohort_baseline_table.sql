-- Levels of four categories and moments of six vital signs, per arm.
-- uses: encounter_table, inpatient_cases
WITH member AS (
    SELECT *, unnest(['all', if(encounter_num IN (SELECT encounter_num FROM inpatient_cases),
        'inpatient', 'outpatient')]) AS arm
    FROM encounter_table
), line AS (
    SELECT arm, variable, coalesce(level, '(missing)') AS level, count(*) AS n,
        NULL::DOUBLE AS mean_value, NULL::DOUBLE AS sd_value
    FROM member UNPIVOT INCLUDE NULLS (
        level FOR variable IN (geschlecht, altersgruppe, triage, transport))
    GROUP BY ALL
    UNION ALL
    SELECT arm, variable, '(measured)', count(x), avg(x), stddev_samp(x)
    FROM member UNPIVOT INCLUDE NULLS (x FOR variable IN (
        atemfrequenz, saettigung, blutdruck_sys, herzfrequenz, kerntemperatur, schmerzskala))
    GROUP BY ALL
)
SELECT arm, variable, level, n,
    n / (SELECT count(*) FROM member WHERE member.arm = line.arm) AS share, mean_value, sd_value
FROM line
