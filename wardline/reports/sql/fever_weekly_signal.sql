-- Weekly febrile visits against the eight weeks before.
WITH weekly AS (
    SELECT
        site,
        date_trunc('week', v.start_date)::DATE AS week_start,
        count(DISTINCT encounter_num) AS measured,
        count(DISTINCT encounter_num) FILTER (nval_num >= 38) AS febrile
    FROM (SELECT *, unnest([coalesce(location_cd, 'unknown'), '(all)']) AS site
          FROM visit_dimension) v
    JOIN observation_fact USING (encounter_num)
    WHERE v.start_date IS NOT NULL AND nval_num IS NOT NULL
        AND concept_cd = 'LOINC:8329-5' AND units_cd IN ('Cel', 'C', 'Celsius')
    GROUP BY ALL
), compared AS (
    SELECT
        w.*,
        coalesce(sum(earlier.measured), 0)::BIGINT AS baseline_measured,
        coalesce(sum(earlier.febrile), 0)::BIGINT AS baseline_febrile
    FROM weekly w
    LEFT JOIN weekly earlier
        ON earlier.site = w.site AND w.week_start - earlier.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT *, febrile >= 3 AND febrile * baseline_measured > 2 * baseline_febrile * measured AS alarm
FROM compared
