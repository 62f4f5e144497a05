-- Every encounter and known patient that facts are filed under, whenever the visit starts.
-- uses: ranked_facts
SELECT
    pair.encounter_num,
    pair.patient_num,
    date_part('year', age(v.start_date, p.birth_date))::INTEGER AS age_in_years,
    p.sex_cd AS gender,
    v.start_date AS admission_date,
    v.end_date AS discharge_date,
    (SELECT first(f.start_date ORDER BY precedence) FROM ranked_facts f
     WHERE f.encounter_num = pair.encounter_num
        AND f.provider_id = 'P21' AND starts_with(f.concept_cd, 'P21:ADMR')) AS p21_aufnahmedatum
FROM (SELECT DISTINCT encounter_num, patient_num FROM observation_fact) pair
JOIN visit_dimension v ON v.encounter_num = pair.encounter_num
JOIN patient_dimension p ON p.patient_num = pair.patient_num
