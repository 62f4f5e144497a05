-- Each procedure with the best of the stays that cover it.
WITH billed AS (
    FROM observation_fact WHERE provider_id = 'P21' AND modifier_cd = '@' AND start_date IS NOT NULL
)
SELECT
    p.encounter_num,
    p.instance_num,
    p.concept_cd,
    p.start_date AS performed_at,
    s.tval_char AS department,
    s.concept_cd = 'P21:DEP:CC' AS intensive
FROM (FROM billed WHERE concept_cd ^@ 'OPS') p
LEFT JOIN (FROM billed WHERE concept_cd ^@ 'P21:DEP') s ON s.encounter_num = p.encounter_num
    AND s.start_date <= p.start_date AND p.start_date < coalesce(s.end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY p.encounter_num, p.instance_num, p.concept_cd, p.start_date
    ORDER BY s.start_date DESC, s.instance_num DESC, s.concept_cd DESC, s.tval_char DESC NULLS LAST
) = 1
