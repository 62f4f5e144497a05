-- Each code's ancestors. No shortest path is longer than the code has ancestors.
WITH RECURSIVE reach(concept_cd, ancestor_cd) AS (
    SELECT concept_cd, concept_cd FROM concept_hierarchy
    UNION
    SELECT reach.concept_cd, parent_cd
    FROM reach JOIN concept_hierarchy step ON step.concept_cd = ancestor_cd
    WHERE parent_cd IS NOT NULL
), path(concept_cd, ancestor_cd, distance, longest) AS (
    SELECT concept_cd, concept_cd, 0, count(*) FROM reach GROUP BY concept_cd
    UNION
    SELECT path.concept_cd, parent_cd, distance + 1, longest
    FROM path JOIN concept_hierarchy step ON step.concept_cd = ancestor_cd
    WHERE parent_cd IS NOT NULL AND distance < longest
)
SELECT concept_cd, ancestor_cd, min(distance) AS distance FROM path GROUP BY ALL
