-- The blocked pairs and the kinds of pseudonym that block them.
-- uses: blocking_entries
SELECT
    encounter_num,
    patient_num,
    bool_or(kind = 'PAT') AS by_patient,
    bool_or(kind = 'ENC') AS by_encounter,
    bool_or(kind = 'BIL') AS by_billing
FROM blocking_entries
GROUP BY ALL
