-- The cohort's billed procedures.
-- uses: study_cohort
WITH fact AS (
    SELECT *, (encounter_num, instance_num) AS instance
    FROM observation_fact WHERE provider_id = 'P21' AND concept_cd ^@ 'OPS'
)
SELECT
    encounter_num,
    base.concept_cd[5:] AS ops_code,
    (SELECT max(q.start_date) FROM fact q WHERE q.instance = base.instance AND q.modifier_cd = '@')
        AS ops_datum,
    (SELECT first(q.nval_num ORDER BY q.start_date DESC, q.concept_cd DESC, q.nval_num DESC)
     FROM fact q WHERE q.instance = base.instance AND q.modifier_cd = 'cdVersion') AS ops_version,
    (SELECT first(q.tval_char ORDER BY q.start_date DESC, q.tval_char DESC)
     FROM fact q WHERE q.instance = base.instance AND q.modifier_cd = 'localisation'
        AND q.concept_cd = 'OPS:' || base.concept_cd[5:]) AS ops_lokalisation
FROM study_cohort JOIN fact base USING (encounter_num)
WHERE base.modifier_cd = '@'
