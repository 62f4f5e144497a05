-- Which of the standard study's code criteria each fact meets. Its code list comes first.
WITH listed_complaint AS (
    SELECT unnest([
        'CEDIS:003', 'CEDIS:004', 'CEDIS:005', 'CEDIS:006', 'CEDIS:007', 'CEDIS:008',
        'CEDIS:054', 'CEDIS:107', 'CEDIS:151', 'CEDIS:251', 'CEDIS:257', 'CEDIS:352',
        'CEDIS:403', 'CEDIS:404', 'CEDIS:504', 'CEDIS:651', 'CEDIS:866', 'CEDIS:999'
    ])
), listed_diagnosis AS (
    SELECT unnest([
        'ICD10GM:I10.01', 'ICD10GM:I10.91', 'ICD10GM:I11.01', 'ICD10GM:I11.91', 'ICD10GM:R03.0'
    ])
)
SELECT
    encounter_num,
    import_date,
    starts_with(concept_cd, 'ICD10GM:') AND provider_id = '@' AND modifier_cd = '@' AS diagnosis,
    regexp_matches(concept_cd, '^(CEDIS|75322-8)') AND modifier_cd = '@' AS complaint,
    provider_id = '@' AND (
        modifier_cd = '@' AND concept_cd IN (FROM listed_complaint)
        OR concept_cd IN (FROM listed_diagnosis)
    ) AS code_list
FROM observation_fact
