-- Triage level and system of every visit.
-- uses: triage_by_encounter
SELECT encounter_num, triage, triagesystem
FROM visit_dimension LEFT JOIN triage_by_encounter USING (encounter_num)
