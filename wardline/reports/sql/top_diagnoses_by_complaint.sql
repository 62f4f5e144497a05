-- The five most frequent diagnosis categories of each complaint.
WITH stated AS (
    SELECT encounter_num, concept_cd FROM observation_fact
    WHERE provider_id = '@' AND modifier_cd = '@'
), presented AS (
    SELECT DISTINCT encounter_num, regexp_replace(concept_cd, '^CEDIS(30)?:', '') AS complaint
    FROM stated WHERE regexp_matches(concept_cd, '^CEDIS(30)?:')
), together AS (
    SELECT complaint, concept_cd[9:11] AS category, count(DISTINCT encounter_num) AS encounters
    FROM presented JOIN stated USING (encounter_num)
    WHERE concept_cd LIKE 'ICD10GM:_%'
    GROUP BY ALL
)
SELECT
    complaint,
    row_number() OVER (PARTITION BY complaint ORDER BY encounters DESC, category)::INTEGER AS place,
    category,
    encounters,
    encounters / (SELECT count(*) FROM presented p WHERE p.complaint = together.complaint) AS share
FROM together
QUALIFY place <= 5
