-- The case attributes of every encounter that has billing facts.
-- uses: ranked_facts
SELECT
    encounter_num,
    first(t ORDER BY p, t DESC) FILTER (c = 'EDREC:IKNR') AS iknr,
    first(n ORDER BY p, n DESC) FILTER (c = 'LOINC:80904-6' AND modifier_cd = '@') AS geburtsjahr,
    first(c[9:] ORDER BY p) FILTER (c ^@ 'P21:SEX') AS geschlecht,
    first(t ORDER BY p, t DESC) FILTER (c = 'EDREC:ZIPCODE') AS zipcode,
    first(start_date ORDER BY p) FILTER (c ^@ 'P21:ADMR') AS aufnahmedatum,
    first(c[10:] ORDER BY p) FILTER (c ^@ 'P21:ADMR') AS aufnahmegrund,
    first(c[10:] ORDER BY p) FILTER (c ^@ 'P21:ADMC') AS aufnahmeanlass,
    first(c[11:] ORDER BY p) FILTER (c ^@ 'P21:MERGE' AND NOT c ^@ 'P21:MERGE:J')
        AS "fallzusammenführung_grund",
    first(if(c[11:] = 'J', 'Y', 'NA') ORDER BY p) FILTER (c ^@ 'P21:MERGE:J')
        AS "fallzusammenführung",
    first(n ORDER BY p, n DESC) FILTER (c ^@ 'P21:DCC') AS verweildauer_intensiv,
    first(start_date ORDER BY p) FILTER (c ^@ 'P21:DISR') AS entlassung_ts,
    first(c[10:] ORDER BY p) FILTER (c ^@ 'P21:DISR') AS entlassungsgrund,
    first(n ORDER BY p, n DESC) FILTER (c ^@ 'P21:DV') AS beatmungsstunden,
    first(start_date ORDER BY p) FILTER (c ^@ 'P21:PREADM') AS "behandlungsbeginn_vorstationär_ts",
    first(n ORDER BY p, n DESC) FILTER (c ^@ 'P21:PREADM') AS "behandlungstage_vorstationär",
    first(start_date ORDER BY p) FILTER (c ^@ 'P21:POSTDIS') AS "behandlungsende_nachstationär_ts",
    first(n ORDER BY p, n DESC) FILTER (c ^@ 'P21:POSTDIS') AS "behandlungstage_nachstationär"
FROM (SELECT *, concept_cd AS c, tval_char AS t, nval_num AS n, precedence AS p FROM ranked_facts)
WHERE provider_id = 'P21'
GROUP BY encounter_num
