-- Every visit with its ranked facts, or with one empty row if it has none.
-- uses: ranked_facts
SELECT v.encounter_num, f.* EXCLUDE (encounter_num), if(modifier_cd = '@', concept_cd, NULL) AS base
FROM visit_dimension v
LEFT JOIN ranked_facts f ON f.encounter_num = v.encounter_num
