-- Celsius temperatures with their fever label.
SELECT nval_num AS temperature_celsius, (nval_num >= 38)::INTEGER AS has_fever
FROM observation_fact
WHERE nval_num IS NOT NULL
    AND concept_cd = 'LOINC:8329-5' AND units_cd IN ('Cel', 'C', 'Celsius')
