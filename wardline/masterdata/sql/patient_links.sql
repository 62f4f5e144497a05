-- The patient numbers that share a pseudonym, in both directions and each with itself.
SELECT DISTINCT a.patient_num AS here, b.patient_num AS there
FROM patient_mapping a JOIN patient_mapping b USING (patient_ide)
