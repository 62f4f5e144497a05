-- Facts, encounters and patients at or below each node.
-- uses: concept_ancestors
SELECT
    ancestor_cd AS concept_cd,
    count(encounter_num) AS fact_rows,
    count(DISTINCT encounter_num) AS encounters,
    count(DISTINCT patient_num) AS patients
FROM concept_ancestors a
LEFT JOIN observation_fact f ON f.concept_cd = a.concept_cd AND modifier_cd = '@'
WHERE ancestor_cd IN (SELECT concept_cd FROM concept_hierarchy)
GROUP BY ancestor_cd
