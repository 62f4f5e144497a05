-- The facts whose own encounter and patient are not blocked.
-- uses: consent_exclusions
SELECT * FROM observation_fact ANTI JOIN consent_exclusions USING (encounter_num, patient_num)
