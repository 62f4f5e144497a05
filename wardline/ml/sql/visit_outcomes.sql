-- Every visit with its site and whether it led to an inpatient admission.
SELECT *, coalesce(location_cd, 'unknown') AS site, (encounter_num IN (
        SELECT encounter_num FROM observation_fact
        WHERE provider_id = 'P21' AND concept_cd ^@ 'P21:ADMR'
    ))::INTEGER AS admitted
FROM visit_dimension
