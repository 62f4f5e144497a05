-- Each pair with each register entry that blocks it.
-- uses: encounter_identifiers
SELECT encounter_num, patient_num, kind, create_date
FROM encounter_identifiers
JOIN optinout_patients ON pat_ref = kind AND pat_psn = identifier
WHERE (study_id, optinout) IN (('EDREC', 'O'), ('CERT', 'I'))
