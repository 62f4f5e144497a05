-- Vital signs of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:9279-1') AS atemfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:20564-1') AS saettigung,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:8480-6') AS blutdruck_sys,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:8867-4') AS herzfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:8329-5') AS kerntemperatur,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:72514-3') AS schmerzskala
FROM (SELECT *, nval_num AS n FROM visit_facts)
GROUP BY encounter_num
