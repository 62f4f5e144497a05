-- The vital signs of every encounter that has any, from all facts at once.
-- uses: ranked_facts
SELECT
    encounter_num,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:9279-1') AS atemfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:20564-1') AS saettigung,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:8480-6') AS blutdruck_sys,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:8867-4') AS herzfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:8329-5') AS kerntemperatur,
    first(n ORDER BY precedence, n DESC) FILTER (concept_cd = 'LOINC:72514-3') AS schmerzskala
FROM (SELECT *, nval_num AS n FROM ranked_facts)
WHERE modifier_cd = '@'
    AND concept_cd IN (
        'LOINC:9279-1', 'LOINC:20564-1', 'LOINC:8480-6',
        'LOINC:8867-4', 'LOINC:8329-5', 'LOINC:72514-3'
    )
GROUP BY encounter_num
