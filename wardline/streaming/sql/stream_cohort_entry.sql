-- When each encounter first met the three code criteria.
-- uses: criterion_facts
SELECT *, greatest(diagnosis_at, complaint_at, code_list_at) AS eligible_at
FROM (
    SELECT
        encounter_num,
        min(import_date) FILTER (diagnosis) AS diagnosis_at,
        min(import_date) FILTER (complaint) AS complaint_at,
        min(import_date) FILTER (code_list) AS code_list_at
    FROM criterion_facts
    GROUP BY encounter_num
)
WHERE COLUMNS(*) IS NOT NULL
