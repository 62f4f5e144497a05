-- The fever model's training data: every body temperature recorded in degrees Celsius.
-- The code and the threshold are bound from the catalogue, which the streams use too.
SELECT reading.nval_num AS temperature_celsius, int(reading.nval_num >= :fever_from) AS has_fever
FROM observation_fact AS reading
WHERE reading.concept_cd = :temperature_code
    AND reading.units_cd IN ('Cel', 'C', 'Celsius') -- the spellings of the unit
    AND reading.nval_num IS NOT NULL
