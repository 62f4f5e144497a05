-- Coma scale and disability score of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:9269-2') AS gcs_summe,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:9267-6') AS gcs_augen,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:9270-0') AS gcs_verbal,
    first(n ORDER BY precedence, n DESC) FILTER (base = 'LOINC:9268-4') AS gcs_motorisch,
    first(n::BIGINT::DECIMAL(19, 5) ORDER BY precedence, n DESC)
        FILTER (base = 'LOINC:75859-9' OR base ^@ 'RANKIN:') AS rankin
FROM (SELECT *, nval_num AS n FROM visit_facts)
GROUP BY encounter_num
