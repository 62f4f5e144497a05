-- All readings of each vital sign at each site, in ascending order.
SELECT
    coalesce(location_cd, 'unknown') AS site,
    concept_cd,
    list(nval_num ORDER BY nval_num) AS readings
FROM observation_fact LEFT JOIN visit_dimension USING (encounter_num)
WHERE modifier_cd = '@' AND nval_num IS NOT NULL
    AND concept_cd IN (
        'LOINC:9279-1', 'LOINC:20564-1', 'LOINC:8480-6',
        'LOINC:8867-4', 'LOINC:8329-5', 'LOINC:72514-3'
    )
GROUP BY ALL
