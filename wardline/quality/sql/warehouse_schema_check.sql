-- Rows, nulls, empty texts and distinct values of every column of the six star tables.
WITH cell AS (
    SELECT 'observation_fact' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM observation_fact)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'patient_dimension', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_dimension)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'visit_dimension', * FROM (SELECT COLUMNS(*)::VARCHAR FROM visit_dimension)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'patient_mapping', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_mapping)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'encounter_mapping', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounter_mapping)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'optinout_patients', * FROM (SELECT COLUMNS(*)::VARCHAR FROM optinout_patients)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count
FROM cell
GROUP BY ALL
