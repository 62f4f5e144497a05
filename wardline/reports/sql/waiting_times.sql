-- Median and 90th percentile of the waits.
-- uses: enc_triage, enc_process_times
WITH timed AS (
    SELECT
        coalesce(location_cd, 'unknown') AS site,
        coalesce(triage, '(missing)') AS triage,
        (epoch_us(COLUMNS('_ts$')) - epoch_us(start_date)) / 60e6
    FROM visit_dimension
    JOIN enc_triage USING (encounter_num)
    JOIN enc_process_times USING (encounter_num)
), wait AS (
    FROM timed UNPIVOT (minutes FOR stage IN (
        triage_ts AS 'triage', start_arztkontakt_ts AS 'physician', start_therapie_ts AS 'therapy'))
)
SELECT
    site,
    triage,
    stage,
    count(*) AS visits,
    quantile_cont(minutes, 0.5) AS median_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes
FROM wait
WHERE minutes >= 0
GROUP BY ALL
