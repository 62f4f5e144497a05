-- Per site, quarter and feature, the distance of its values from those of 2022.
-- uses: admission_dataset
WITH dated AS (
    SELECT d.* EXCLUDE (site, encounter_num, admitted), unnest([site, '(all)']) AS site,
        year(start_date) = 2022 AS is_baseline, date_trunc('quarter', start_date)::DATE AS quarter
    FROM admission_dataset d JOIN visit_dimension USING (encounter_num)
    WHERE year(start_date) >= 2022
), cells AS (
    FROM (
        SELECT site, is_baseline, quarter, COLUMNS(* EXCLUDE (site, is_baseline, quarter))::VARCHAR
        FROM dated
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        age_in_years, sex_cd, transport, cedis, triage, atemfrequenz, saettigung, blutdruck_sys,
        herzfrequenz, kerntemperatur, schmerzskala
    ))
), counted AS (
    SELECT q.site, q.quarter AS quarter_start, feature, value,
        count(*) FILTER (NOT is_baseline) AS n, count(*) FILTER (is_baseline) AS m
    FROM (SELECT DISTINCT site, quarter FROM dated WHERE NOT is_baseline) q
    JOIN cells c ON c.site = q.site AND (is_baseline OR c.quarter = q.quarter)
    GROUP BY ALL
), gaps AS (
    SELECT site, quarter_start, feature,
        abs(n / nullif(sum(n) OVER whole, 0) - m / nullif(sum(m) OVER whole, 0)) AS own,
        abs(sum(n) OVER so_far / nullif(sum(n) OVER whole, 0)
            - sum(m) OVER so_far / nullif(sum(m) OVER whole, 0)) AS accumulated
    FROM counted
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY site, quarter_start, feature),
        so_far AS (PARTITION BY site, quarter_start, feature ORDER BY try_cast(value AS DOUBLE))
), distances AS (
    SELECT site, quarter_start, feature,
        if(feature IN ('sex_cd', 'transport', 'cedis', 'triage'), sum(own) / 2, max(accumulated))
            AS distance
    FROM gaps
    GROUP BY site, quarter_start, feature
)
SELECT site, quarter_start, feature,
    sum(n)::BIGINT AS visits, sum(if(value IS NULL, 0, n))::BIGINT AS filled,
    sum(m)::BIGINT AS baseline_visits, sum(if(value IS NULL, 0, m))::BIGINT AS baseline_filled,
    any_value(distance) AS distance
FROM counted LEFT JOIN distances USING (site, quarter_start, feature)
GROUP BY ALL
