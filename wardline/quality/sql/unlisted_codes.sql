-- The codes in use that the hierarchy lacks.
WITH spelling AS (
    SELECT concept_cd, is_listed, translate(trim(concept_cd, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (
        SELECT concept_cd, true AS is_listed FROM concept_hierarchy
        UNION SELECT concept_cd, false FROM observation_fact
    )
)
SELECT
    f.concept_cd,
    count(*) AS fact_rows,
    count(DISTINCT encounter_num) AS encounters,
    min(import_date) AS first_import,
    (SELECT min(listed.concept_cd) FROM spelling used JOIN spelling listed USING (plain)
     WHERE used.concept_cd = f.concept_cd AND listed.is_listed) AS suggestion
FROM observation_fact f ANTI JOIN concept_hierarchy USING (concept_cd)
GROUP BY f.concept_cd
