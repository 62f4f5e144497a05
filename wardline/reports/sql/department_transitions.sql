-- The moves between consecutive department stays.
WITH stay AS (
    SELECT DISTINCT
        encounter_num, start_date, instance_num, coalesce(tval_char, '(missing)') AS department
    FROM observation_fact
    WHERE concept_cd ^@ 'P21:DEP' AND provider_id = 'P21' AND modifier_cd = '@'
        AND start_date IS NOT NULL
), move AS (
    SELECT department AS from_department, lead(department, 1, '(end)') OVER (
            PARTITION BY encounter_num ORDER BY start_date, instance_num, department
        ) AS to_department
    FROM stay
)
SELECT from_department, to_department, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share
FROM move
GROUP BY from_department, to_department
