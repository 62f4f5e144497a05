-- Four columns for the consented visits with a circulatory, respiratory or symptom diagnosis.
-- uses: enc_demographics, consent_exclusions, enc_triage, enc_vitals, enc_disposition
SELECT encounter_num, patient_num, altersgruppe, triage, kerntemperatur, verbleib
FROM enc_demographics
ANTI JOIN consent_exclusions USING (encounter_num, patient_num)
JOIN enc_triage USING (encounter_num)
JOIN enc_vitals USING (encounter_num)
JOIN enc_disposition USING (encounter_num)
WHERE aufnahme_ts >= TIMESTAMP '2023-01-01' AND encounter_num IN (
    SELECT encounter_num FROM observation_fact
    WHERE regexp_matches(concept_cd, '^ICD10GM:[IJR]') AND provider_id = '@' AND modifier_cd = '@'
)
