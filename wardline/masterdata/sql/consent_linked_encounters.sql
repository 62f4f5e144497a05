-- The pairs whose patient is linked to a blocked number, and whether consent lets them through.
-- uses: consent_linked_patients, consent_exclusions
SELECT DISTINCT encounter_num, patient_num, hops, blocked_via, by_patient IS NULL AS slips_through
FROM observation_fact
JOIN consent_linked_patients USING (patient_num)
LEFT JOIN consent_exclusions USING (encounter_num, patient_num)
