-- Resistant pathogens of every visit.
-- uses: visit_facts
WITH finding AS (
    SELECT
        encounter_num,
        precedence,
        if(base ^@ 'EDREC:PATHOGENE:', base[17:], NULL) AS rest,
        replace(split_part(rest, ':', 1), 'OTH', 'Andere MRE') AS pathogen,
        CASE
            WHEN rest = '4MRGN' THEN base
            WHEN rest = 'AMRO:NEG' THEN 'keine MRE'
            WHEN rest = 'MRSA:NEG' THEN 'Kein MRSA'
            WHEN regexp_full_match(rest, '(MRSA|[34]MRGN|VRE|OTH)(:CONF|:PB)?') THEN pathogen
            WHEN regexp_full_match(rest, '(MRSA|[34]MRGN|VRE|OTH):SUSP') THEN 'V.a. ' || pathogen
            ELSE base
        END AS label
    FROM visit_facts
)
SELECT
    encounter_num,
    arg_min(label, precedence) FILTER (rest ^@ 'AMRO') AS keime,
    arg_min(label, precedence) FILTER (rest ^@ 'MRSA') AS keime_mrsa,
    arg_min(label, precedence) FILTER (rest ^@ '3MRGN') AS keime_3mrgn,
    arg_min(label, precedence) FILTER (rest ^@ '4MRGN') AS keime_4mrgn,
    arg_min(label, precedence) FILTER (rest ^@ 'VRE') AS keime_vre,
    arg_min(label, precedence) FILTER (rest ^@ 'OTH') AS keime_andere
FROM finding
GROUP BY encounter_num
