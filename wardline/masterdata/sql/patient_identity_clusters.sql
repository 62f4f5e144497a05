-- Each patient number with the smallest number it is connected to, and the cluster's size.
-- uses: patient_links
WITH RECURSIVE connected(patient_num, reached) AS (
    SELECT here, there FROM patient_links
    UNION
    SELECT patient_num, there FROM connected JOIN patient_links ON here = reached
)
SELECT patient_num, min(reached) AS person_num, count(*) AS cluster_size
FROM connected
GROUP BY patient_num
