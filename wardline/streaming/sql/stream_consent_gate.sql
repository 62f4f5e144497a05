-- The permitted facts of each record.
-- uses: permitted_facts
SELECT encounter_num, patient_num, provider_id, count(*) AS fact_rows,
    max(import_date) AS last_import
FROM permitted_facts
GROUP BY ALL
