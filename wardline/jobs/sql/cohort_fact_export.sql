-- The facts filed under a cohort row, without billing pseudonyms.
-- uses: study_cohort
SELECT * FROM observation_fact SEMI JOIN study_cohort USING (encounter_num, patient_num)
WHERE NOT contains(translate(concept_cd, 'ACDEFLR', 'acdeflr'), 'edrec:fall')
