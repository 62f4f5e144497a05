-- Each patient number's nearest blocked number. No shortest path is longer than its cluster.
-- uses: patient_links, patient_identity_clusters
WITH RECURSIVE path(patient_num, hops, blocked_via) AS (
    SELECT patient_num, 0, patient_num
    FROM patient_mapping JOIN optinout_patients ON pat_psn = patient_ide AND pat_ref = 'PAT'
    WHERE (study_id, optinout) IN (('EDREC', 'O'), ('CERT', 'I'))
    UNION
    SELECT there, hops + 1, blocked_via
    FROM path
    JOIN patient_identity_clusters USING (patient_num)
    JOIN patient_links ON here = patient_num
    WHERE hops < cluster_size
)
SELECT * FROM path
QUALIFY row_number() OVER (PARTITION BY patient_num ORDER BY hops, blocked_via) = 1
