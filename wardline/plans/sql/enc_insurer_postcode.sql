-- Insurer and postcode of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    first(tval_char ORDER BY precedence, tval_char DESC) FILTER (code = 'EDREC:KKNAME') AS kkname,
    first(tval_char ORDER BY precedence, tval_char DESC) FILTER (code = 'EDREC:IKNR') AS iknr,
    first(tval_char ORDER BY precedence, tval_char DESC) FILTER (code = 'EDREC:ZIPCODE') AS plz,
    plz[:3] AS plz_kurz
FROM (SELECT *, if(provider_id = '@', concept_cd, NULL) AS code FROM visit_facts)
GROUP BY encounter_num
