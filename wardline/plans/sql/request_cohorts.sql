-- The candidates that survive all steps of a request.
-- uses: request_steps
SELECT request_id, encounter_num, patient_num FROM request_steps WHERE after_complaint
