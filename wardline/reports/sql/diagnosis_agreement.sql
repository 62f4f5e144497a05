-- The leading emergency diagnosis beside the billed main diagnosis.
WITH diagnosis AS (
    SELECT *, concept_cd[9:] AS code FROM observation_fact WHERE concept_cd LIKE 'ICD10GM:_%'
), emergency AS (
    SELECT encounter_num, min(code) AS ed_code FROM diagnosis
    WHERE provider_id = '@' AND modifier_cd = 'EDREC:DIAG:F' GROUP BY ALL
), billed AS (
    SELECT encounter_num, min(code) AS inpatient_code FROM diagnosis
    WHERE provider_id = 'P21' AND modifier_cd = 'diagType' AND tval_char = 'HD' GROUP BY ALL
)
SELECT *, if(ed_code = inpatient_code, 'same',
        if(ed_code[:3] = inpatient_code[:3], 'category', 'different')) AS agreement
FROM emergency JOIN billed USING (encounter_num)
