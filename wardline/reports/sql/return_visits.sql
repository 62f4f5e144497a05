-- The next visit of the same patient after each completed visit.
SELECT
    v.encounter_num,
    v.patient_num,
    first(later.encounter_num ORDER BY later.start_date, later.encounter_num) AS next_encounter_num,
    (epoch_us(min(later.start_date)) - epoch_us(v.end_date)) / 3600e6 AS gap_hours,
    coalesce(gap_hours <= 72, false) AS within_72h
FROM visit_dimension v
LEFT JOIN visit_dimension later
    ON later.patient_num = v.patient_num AND later.start_date > v.end_date
WHERE v.end_date >= v.start_date
GROUP BY v.encounter_num, v.patient_num, v.end_date
