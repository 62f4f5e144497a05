-- The cohort's dated department stays.
-- uses: study_cohort
WITH fact AS (
    FROM observation_fact WHERE provider_id = 'P21' AND concept_cd ^@ 'P21:DEP'
), winner AS (
    FROM fact
    QUALIFY row_number() OVER (
        PARTITION BY encounter_num, instance_num
        ORDER BY modifier_cd = '@' DESC, start_date DESC NULLS LAST, concept_cd DESC,
            modifier_cd DESC, end_date DESC NULLS LAST
    ) = 1
)
SELECT
    encounter_num,
    fact.tval_char AS fab_fachabteilung,
    winner.start_date AS fab_aufnahmedatum,
    winner.end_date AS fab_entlassungsdatum,
    if(winner.concept_cd[9:] = 'CC', 'Y', 'N') AS intensivbett
FROM study_cohort
JOIN fact USING (encounter_num)
JOIN winner USING (encounter_num, instance_num)
WHERE fact.modifier_cd = '@' AND winner.start_date IS NOT NULL
