-- Each dated visit with the patient's earlier visits.
-- uses: visit_outcomes
SELECT
    v.encounter_num,
    v.patient_num,
    count(*) FILTER (e.start_date >= v.start_date - INTERVAL 365 DAY) AS visits_365d,
    count(*) FILTER (e.start_date >= v.start_date - INTERVAL 365 DAY AND e.admitted = 1)
        AS admissions_365d,
    max(e.start_date) AS previous_start
FROM visit_dimension v
LEFT JOIN visit_outcomes e ON e.patient_num = v.patient_num AND e.start_date < v.start_date
WHERE v.start_date IS NOT NULL
GROUP BY v.encounter_num, v.patient_num
