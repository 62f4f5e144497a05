-- Presenting complaint of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    if(code IN ('75322-8:UNK', 'CEDIS30:UNK'), '999', if(code ^@ 'CEDIS', code[9:], code[8:]))
        AS cedis,
    cedis_text,
    symptom_dauer
FROM (
    SELECT
        encounter_num,
        first(base ORDER BY precedence) FILTER (regexp_matches(base, '^(CEDIS|75322-8)')) AS code,
        first(tval_char ORDER BY precedence, tval_char DESC) FILTER (base = 'EDREC:COMPLAINT')
            AS cedis_text,
        first(nval_num ORDER BY precedence, nval_num DESC) FILTER (base = 'EDREC:SYMPTOMDURATION')
            AS symptom_dauer
    FROM visit_facts
    GROUP BY encounter_num
)
