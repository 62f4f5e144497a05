-- Ward admissions beside their billed admissions.
WITH dated AS (
    FROM observation_fact WHERE modifier_cd = '@' AND start_date IS NOT NULL
), transferred AS (
    SELECT encounter_num, max(start_date) AS transfer_ts FROM dated
    WHERE provider_id = '@' AND regexp_full_match(concept_cd, 'EDREC:TRANSFER:[135]') GROUP BY ALL
), billed AS (
    SELECT encounter_num, max(start_date) AS admission_ts FROM dated
    WHERE provider_id = 'P21' AND concept_cd ^@ 'P21:ADMR' GROUP BY ALL
)
SELECT *, CASE
        WHEN abs(epoch_us(transfer_ts) - epoch_us(admission_ts)) <= 86400e6 THEN 'linked'
        WHEN admission_ts IS NULL THEN 'awaiting_billing'
        WHEN transfer_ts IS NULL THEN 'billing_only'
        ELSE 'far_apart'
    END AS status
FROM transferred FULL JOIN billed USING (encounter_num)
