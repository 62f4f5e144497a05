-- The last vital signs at or before physician contact.
-- uses: enc_process_times, visit_facts
SELECT
    encounter_num,
    contact_ts,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:9279-1') AS atemfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:20564-1') AS saettigung,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:8480-6') AS blutdruck_sys,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:8867-4') AS herzfrequenz,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:8329-5') AS kerntemperatur,
    first(n ORDER BY precedence, n DESC) FILTER (known = 'LOINC:72514-3') AS schmerzskala
FROM (
    SELECT encounter_num, precedence, nval_num AS n, start_arztkontakt_ts AS contact_ts,
        if(n IS NOT NULL AND start_date <= contact_ts, base, NULL) AS known
    FROM enc_process_times JOIN visit_facts USING (encounter_num)
)
WHERE contact_ts IS NOT NULL
GROUP BY encounter_num, contact_ts
