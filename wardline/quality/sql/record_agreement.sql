-- Agreement between the emergency and billing records, per site and field.
-- uses: enc_insurer_postcode, billing_records
WITH comparison AS (
    SELECT
        coalesce(location_cd, 'unknown') AS site,
        unnest(['insurer', 'postcode', 'birth_year']) AS field,
        unnest([e.iknr = b.iknr, plz = zipcode, year(birth_date) = geburtsjahr]) AS agrees
    FROM visit_dimension
    JOIN enc_insurer_postcode e USING (encounter_num)
    LEFT JOIN billing_records b USING (encounter_num)
    LEFT JOIN patient_dimension USING (patient_num)
)
SELECT
    site,
    field,
    count(agrees) AS compared,
    count(*) FILTER (agrees) AS agreeing,
    agreeing / nullif(compared, 0) AS share
FROM comparison
GROUP BY site, field
