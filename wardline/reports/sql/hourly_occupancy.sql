-- The visits present at each site and full hour.
SELECT
    coalesce(location_cd, 'unknown') AS site,
    hour_ts,
    count(*) AS present,
    count(*) FILTER (start_date < hour_ts - INTERVAL 4 HOUR) AS over_four_hours
FROM (
    SELECT *, unnest(range(date_trunc('hour', start_date), end_date, INTERVAL 1 HOUR)) AS hour_ts
    FROM visit_dimension
    WHERE end_date > start_date AND end_date <= start_date + INTERVAL 7 DAY
)
WHERE hour_ts >= start_date
GROUP BY ALL
