-- The consented visits with their features and outcome.
-- uses: visit_outcomes, consent_exclusions, enc_arrival, enc_complaint, enc_triage, enc_vitals
SELECT
    encounter_num,
    site,
    date_part('year', age(start_date, birth_date))::INTEGER AS age_in_years,
    sex_cd,
    transport,
    cedis,
    triage,
    enc_vitals.* EXCLUDE (encounter_num),
    admitted
FROM visit_outcomes
SEMI JOIN observation_fact USING (encounter_num)
ANTI JOIN consent_exclusions USING (encounter_num)
LEFT JOIN patient_dimension USING (patient_num)
JOIN enc_arrival USING (encounter_num)
JOIN enc_complaint USING (encounter_num)
JOIN enc_triage USING (encounter_num)
JOIN enc_vitals USING (encounter_num)
