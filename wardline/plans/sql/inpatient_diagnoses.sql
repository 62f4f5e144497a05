-- The cohort's billed diagnoses.
-- uses: study_cohort, ranked_facts
WITH fact AS (
    SELECT *, tval_char AS t, nval_num AS n, modifier_cd AS m FROM ranked_facts
    WHERE provider_id = 'P21' AND concept_cd ^@ 'ICD10GM:'
), qualifier AS (
    SELECT
        encounter_num,
        instance_num,
        concept_cd,
        first(t ORDER BY precedence, t DESC) FILTER (m = 'diagType') AS kind,
        (first(t ORDER BY precedence, t DESC) FILTER (m = 'sdFrom'))[9:] AS main,
        first(n ORDER BY precedence, n DESC) FILTER (m = 'cdVersion') AS version,
        first(t ORDER BY precedence, t DESC) FILTER (m = 'certainty') AS certainty,
        first(t ORDER BY precedence, t DESC) FILTER (m = 'localisation') AS side
    FROM fact
    GROUP BY encounter_num, instance_num, concept_cd
)
SELECT
    encounter_num,
    concept_cd[9:] AS icd_code,
    kind AS diagnoseart,
    main AS "zugehörige_hd",
    version::VARCHAR AS icd_version,
    certainty AS icd_diagnosesicherheit,
    side AS icd_lokalisierung,
    if(length(main) > 0, certainty, NULL) AS "sekundär_diagnosesicherheit",
    if(length(main) > 0, side, NULL) AS "sekundär_lokalisierung"
FROM study_cohort
JOIN fact USING (encounter_num)
JOIN qualifier USING (encounter_num, instance_num, concept_cd)
WHERE modifier_cd = '@'
