-- The size of each extract row's cell of age band, sex and short postcode.
-- uses: encounter_table
SELECT
    encounter_num,
    patient_num,
    count(*) OVER cell AS cell_rows,
    count(DISTINCT patient_num) OVER cell AS cell_patients,
    cell_patients < 5 AS at_risk
FROM encounter_table
WINDOW cell AS (PARTITION BY altersgruppe, geschlecht, plz_kurz)
