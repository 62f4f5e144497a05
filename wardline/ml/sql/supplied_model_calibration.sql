-- Predicted and observed admission rates by risk decile.
-- uses: supplied_model_scores, visit_outcomes
WITH binned AS (
    SELECT model_name, probability, admitted AS outcome,
        (row_number() OVER (PARTITION BY model_name ORDER BY probability, encounter_num) - 1) * 10
            // count(*) OVER (PARTITION BY model_name) + 1 AS bin
    FROM supplied_model_scores JOIN visit_outcomes USING (encounter_num)
)
SELECT
    model_name,
    bin::INTEGER AS decile,
    count(*) AS visits,
    count(*) FILTER (outcome = 1) AS admitted,
    avg(probability) AS mean_probability,
    admitted / visits AS observed_rate
FROM binned
GROUP BY model_name, bin
