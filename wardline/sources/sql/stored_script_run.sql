-- Per site, the sizes of the three tables that the example script defines.
WITH visits AS (
    SELECT encounter_num, coalesce(location_cd, 'unknown') AS site
    FROM visit_dimension
    WHERE start_date >= TIMESTAMP '2022-01-01' AND start_date <= TIMESTAMP '2024-12-31'
), readings AS (
    SELECT visits.*, nval_num AS temperature
    FROM visits JOIN observation_fact USING (encounter_num)
    WHERE concept_cd = 'LOINC:8329-5' AND units_cd IN ('Cel', 'C', 'Celsius')
        AND temperature IS NOT NULL
)
SELECT table_name, site, count(*) AS row_count, count(DISTINCT encounter_num) AS encounters,
    avg(temperature) AS mean_temperature
FROM (
    SELECT 'script_visits' AS table_name, *, NULL::DECIMAL(18, 5) AS temperature FROM visits
    UNION ALL SELECT 'script_readings', * FROM readings
    UNION ALL SELECT 'script_fevers', encounter_num, site, max(temperature) FROM readings
        GROUP BY encounter_num, site HAVING max(temperature) >= 38
)
GROUP BY ALL
