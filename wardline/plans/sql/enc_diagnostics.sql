-- Status and time of the examinations of every visit.
-- uses: visit_facts
WITH examination(name, number, label) AS (
    VALUES
        ('labor', '26436-6', 'Labor'),
        ('bga', '18767-4', 'BGA'),
        ('urinschnelltest', '50556-0', 'Urinschnelltest'),
        ('ekg', '34534-8', 'EKG'),
        ('sonographie', '25061-3', 'Sonographie'),
        ('echo', '42148-7', 'Echokardiographie'),
        ('cct', '24725-4', 'cCT'),
        ('ct', '25045-6', 'CT'),
        ('traumascan', '46305-9', 'Traumascan'),
        ('roengten_wirbelsaeule', '38008-9', 'Roengten Wirbelsaeule'),
        ('roentgen_thorax', '30745-4', 'Roengten Thorax'),
        ('roentgen_becken', '28561-9', 'Roengten Becken'),
        ('roentgen_extremitaet', '37637-6', 'Roengten Extremität'),
        ('roentgen_sonstiges', '43468-8', 'Roengten sonstiges'),
        ('mrt', '25056-3', 'mrt')
), latest AS (
    SELECT encounter_num, name, start_date, CASE base
            WHEN 'LOINC:' || number THEN label || ' durchgefuehrt'
            WHEN 'LOINC:' || number || ':NEG' THEN label || ' nicht durchgefuehrt'
            ELSE base
        END AS status
    FROM visit_facts JOIN examination ON base ^@ ('LOINC:' || number)
    QUALIFY row_number() OVER (PARTITION BY encounter_num, name ORDER BY precedence) = 1
), by_name AS (
    SELECT
        encounter_num,
        map_from_entries(list((name, status))) AS s,
        map_from_entries(list((name, start_date))) AS t
    FROM latest
    GROUP BY encounter_num
)
SELECT
    encounter_num,
    s['labor'] AS labor, t['labor'] AS labor_ts,
    s['bga'] AS bga, t['bga'] AS bga_ts,
    s['urinschnelltest'] AS urinschnelltest, t['urinschnelltest'] AS urinschnelltest_ts,
    s['ekg'] AS ekg, t['ekg'] AS ekg_ts,
    s['sonographie'] AS sonographie, t['sonographie'] AS sonographie_ts,
    s['echo'] AS echo, t['echo'] AS echo_ts,
    s['cct'] AS cct, t['cct'] AS cct_ts,
    s['ct'] AS ct, t['ct'] AS ct_ts,
    s['traumascan'] AS traumascan, t['traumascan'] AS traumascan_ts,
    s['roengten_wirbelsaeule'] AS roengten_wirbelsaeule,
    t['roengten_wirbelsaeule'] AS roengten_wirbelsaeule_ts,
    s['roentgen_thorax'] AS roentgen_thorax, t['roentgen_thorax'] AS roentgen_thorax_ts,
    s['roentgen_becken'] AS roentgen_becken, t['roentgen_becken'] AS roentgen_becken_ts,
    s['roentgen_extremitaet'] AS roentgen_extremitaet,
    t['roentgen_extremitaet'] AS roentgen_extremitaet_ts,
    s['roentgen_sonstiges'] AS roentgen_sonstiges, t['roentgen_sonstiges'] AS roentgen_sonstiges_ts,
    s['mrt'] AS mrt, t['mrt'] AS mrt_ts
FROM visit_dimension LEFT JOIN by_name USING (encounter_num)
