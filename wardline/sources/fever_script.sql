-- An example of a script: from the visits of a date range to their febrile encounters.
CREATE TABLE script_visits AS
SELECT encounter_num, coalesce(location_cd, 'unknown') AS site
FROM clinic.visit_dimension
WHERE start_date BETWEEN :start AND :end;

CREATE TABLE script_readings AS
SELECT visit.encounter_num, visit.site, reading.nval_num AS temperature
FROM clinic.observation_fact AS reading
JOIN script_visits AS visit USING (encounter_num)
-- The code of body temperature, and the spellings of degrees Celsius.
WHERE reading.concept_cd = 'LOINC:8329-5'
    AND reading.units_cd IN ('Cel', 'C', 'Celsius')
    AND reading.nval_num IS NOT NULL;

CREATE TABLE script_fevers AS
SELECT encounter_num, site, max(temperature) AS temperature
FROM script_readings
WHERE temperature >= 38
GROUP BY encounter_num, site; -- one row per encounter
