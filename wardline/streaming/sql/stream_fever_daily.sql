-- Distinct temperature readings per site and day.
SELECT
    coalesce(location_cd, 'unknown') AS site,
    reading.start_date::DATE AS reading_date,
    count(*) AS readings,
    count(*) FILTER (nval_num >= 38) AS febrile,
    max(nval_num) AS max_temperature
FROM (
    SELECT DISTINCT encounter_num, instance_num, start_date, nval_num FROM observation_fact
    WHERE concept_cd = 'LOINC:8329-5' AND units_cd IN ('Cel', 'C', 'Celsius')
        AND start_date IS NOT NULL AND nval_num IS NOT NULL
) reading
LEFT JOIN visit_dimension USING (encounter_num)
GROUP BY ALL
