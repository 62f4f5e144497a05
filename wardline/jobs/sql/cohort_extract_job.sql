-- The size of each table of the standard extract.
-- uses: study_cohort, encounter_table, ed_diagnoses, inpatient_diagnoses, inpatient_cases
-- uses: department_stays, inpatient_procedures
SELECT 'temp_joindata' AS table_name, 7 AS column_count, count(*) AS row_count,
    count(DISTINCT encounter_num) AS encounters FROM study_cohort
UNION ALL SELECT 'temp_sample', 11, 1, NULL
UNION ALL SELECT 'temp_encounter_data', 74, count(*), count(DISTINCT encounter_num)
    FROM encounter_table
UNION ALL SELECT 'temp_diagnoses', 4, count(*), count(DISTINCT encounter_num) FROM ed_diagnoses
UNION ALL SELECT 'temp_icd', 9, count(*), count(DISTINCT encounter_num) FROM inpatient_diagnoses
UNION ALL SELECT 'temp_fall', 18, count(*), count(DISTINCT encounter_num) FROM inpatient_cases
UNION ALL SELECT 'temp_fab', 5, count(*), count(DISTINCT encounter_num) FROM department_stays
UNION ALL SELECT 'temp_ops', 5, count(*), count(DISTINCT encounter_num) FROM inpatient_procedures
