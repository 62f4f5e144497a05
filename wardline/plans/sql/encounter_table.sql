-- All emergency columns for every cohort row.
-- uses: study_cohort, enc_demographics, enc_insurer_postcode, enc_arrival, enc_complaint
-- uses: enc_triage, enc_vitals, enc_neuro_scores, enc_pupils, enc_isolation, enc_pathogens
-- uses: enc_diagnostics, enc_disposition, enc_process_times
SELECT
    enc_demographics.*,
    enc_insurer_postcode.* EXCLUDE (encounter_num),
    enc_arrival.* EXCLUDE (encounter_num),
    enc_complaint.* EXCLUDE (encounter_num),
    enc_triage.* EXCLUDE (encounter_num),
    enc_vitals.* EXCLUDE (encounter_num),
    enc_neuro_scores.* EXCLUDE (encounter_num, rankin),
    enc_pupils.* EXCLUDE (encounter_num),
    rankin,
    enc_isolation.* EXCLUDE (encounter_num),
    enc_pathogens.* EXCLUDE (encounter_num),
    enc_diagnostics.* EXCLUDE (encounter_num),
    verbleib,
    enc_process_times.* EXCLUDE (encounter_num)
FROM enc_demographics
SEMI JOIN study_cohort USING (encounter_num, patient_num)
JOIN enc_insurer_postcode USING (encounter_num)
JOIN enc_arrival USING (encounter_num)
JOIN enc_complaint USING (encounter_num)
JOIN enc_triage USING (encounter_num)
JOIN enc_vitals USING (encounter_num)
JOIN enc_neuro_scores USING (encounter_num)
JOIN enc_pupils USING (encounter_num)
JOIN enc_isolation USING (encounter_num)
JOIN enc_pathogens USING (encounter_num)
JOIN enc_diagnostics USING (encounter_num)
JOIN enc_disposition USING (encounter_num)
JOIN enc_process_times USING (encounter_num)
