-- Quantiles of the days from arrival to the last import, per site and record.
WITH delay AS (
    SELECT
        coalesce(location_cd, 'unknown') AS site,
        coalesce(MAP {'@': 'emergency', 'P21': 'billing'}[provider_id], 'other') AS record,
        max(epoch_us(import_date) - epoch_us(v.start_date)) / 86400e6 AS days
    FROM observation_fact JOIN visit_dimension v USING (encounter_num)
    GROUP BY encounter_num, site, record
)
SELECT
    site,
    record,
    count(*) AS visits,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    quantile_cont(days, 0.99) AS p99_days
FROM delay
WHERE days IS NOT NULL
GROUP BY ALL
