-- Isolation of every visit.
-- uses: visit_facts
WITH finding AS (
    SELECT encounter_num, precedence, base, coalesce(MAP {
            'ISOLATION:ISO': 'Isolation',
            'ISOLATION:RISO': 'Umkehrisolation',
            'ISOLATION:ISO:NEG': 'keine Isolation',
            'ISOREASON:U80': 'multiresistenter Keim',
            'ISOREASON:A09.9': 'Gastroenteritis',
            'ISOREASON:A16.9': 'Tuberkulose',
            'ISOREASON:G03.9': 'Meningitis',
            'ISOREASON:OTH': 'Andere'
        }[base[7:]], base) AS label
    FROM visit_facts
)
SELECT
    encounter_num,
    arg_min(label, precedence) FILTER (base ^@ 'EDREC:ISOLATION:') AS isolation_status,
    arg_min(label, precedence) FILTER (base ^@ 'EDREC:ISOREASON:') AS isolation_grund
FROM finding
GROUP BY encounter_num
