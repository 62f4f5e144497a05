-- Where the patient of every visit went.
-- uses: disposition_by_encounter
SELECT encounter_num, verbleib
FROM visit_dimension LEFT JOIN disposition_by_encounter USING (encounter_num)
