-- What remains of each request after each step.
-- uses: request_steps
SELECT
    r.request_id,
    step_number,
    step,
    count(DISTINCT encounter_num) AS ed_cases,
    count(DISTINCT encounter_num) FILTER (p21_aufnahmedatum IS NOT NULL) AS p21_cases,
    count(DISTINCT patient_num) AS patients
FROM (
    SELECT
        request_id,
        unnest([1, 2, 3, 4, 5]) AS step_number,
        unnest(['range', 'consent', 'age', 'diagnosis', 'complaint']) AS step
    FROM extract_requests
) r
LEFT JOIN request_steps s ON s.request_id = r.request_id
    AND [true, after_consent, after_age, after_diagnosis, after_complaint][step_number]
GROUP BY ALL
