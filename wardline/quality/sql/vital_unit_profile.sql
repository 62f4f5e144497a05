-- Units and value ranges of the vital signs.
SELECT
    concept_cd,
    coalesce(units_cd, '(none)') AS unit,
    count(*) AS readings,
    count(*) - count(nval_num) AS missing_values,
    min(nval_num) AS min_value,
    max(nval_num) AS max_value,
    avg(nval_num)::DOUBLE AS mean_value
FROM observation_fact
WHERE modifier_cd = '@'
    AND concept_cd IN (
        'LOINC:9279-1', 'LOINC:20564-1', 'LOINC:8480-6',
        'LOINC:8867-4', 'LOINC:8329-5', 'LOINC:72514-3'
    )
GROUP BY ALL
