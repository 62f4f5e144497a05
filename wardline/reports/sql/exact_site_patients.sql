-- The exact numbers of visits and patients per site and period.
SELECT site, period, count(*) AS visits, count(DISTINCT patient_num) AS patients
FROM visit_dimension,
    unnest([coalesce(location_cd, 'unknown'), '(all)']) AS sites(site),
    unnest([strftime(start_date, '%Y-%m'), strftime(start_date, '%Y'), '(all)']) AS periods(period)
WHERE start_date IS NOT NULL
GROUP BY site, period
