-- Referral and transport of every visit.
-- uses: visit_facts
SELECT
    encounter_num,
    coalesce(MAP {
        'VAP': 'Vertragsarzt/Praxis',
        'KVNPIK': 'KV-Notfallpraxis am Krankenhaus',
        'KVNDAK': 'KV-Notdienst ausserhalb des Krankenhauses',
        'RD': 'Rettungsdienst',
        'NA': 'Notarzt',
        'KLINV': 'Klinik/Verlegung',
        'NPHYS': 'Zuweisung nicht durch Arzt',
        'OTH': 'Andere'
    }[referral[16:]], referral[16:]) AS zuweisung,
    coalesce(MAP {
        ':1': 'KTW', ':2': 'RTW', ':3': 'NAW/NEF/ITW', ':4': 'RTH/ITH',
        ':NA': 'Ohne', ':OTH': 'Andere'
    }[vehicle[16:]], vehicle) AS transport
FROM (
    SELECT
        encounter_num,
        first(base ORDER BY precedence) FILTER (base ^@ 'EDREC:REFERRAL') AS referral,
        first(base ORDER BY precedence) FILTER (base ^@ 'EDREC:TRANSPORT') AS vehicle
    FROM visit_facts
    GROUP BY encounter_num
)
