-- How often each site fills each column of the encounter table.
-- uses: encounter_table
WITH cell AS (
    UNPIVOT (
        SELECT encounter_num, COLUMNS(* EXCLUDE (encounter_num, patient_num)) IS NOT NULL
        FROM encounter_table
    ) ON COLUMNS(* EXCLUDE (encounter_num)) INTO NAME column_name VALUE is_filled
)
SELECT
    coalesce(location_cd, 'unknown') AS site,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_filled) AS filled,
    filled / row_count AS share
FROM cell JOIN visit_dimension USING (encounter_num)
GROUP BY site, column_name
