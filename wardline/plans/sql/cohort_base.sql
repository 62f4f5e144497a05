-- The candidates in the standard study's range.
-- uses: all_candidates
SELECT * FROM all_candidates
WHERE admission_date >= TIMESTAMP '2022-01-01' AND admission_date <= TIMESTAMP '2024-12-31'
