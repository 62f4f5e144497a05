-- Each supplied model's performance. The area under the curve comes from the rank sum.
-- uses: supplied_model_scores, visit_outcomes
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, area ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, area, probability) - 1) / 2 AS mid_rank
    FROM (
        SELECT *, unnest([site, '(all)']) AS area
        FROM supplied_model_scores JOIN visit_outcomes USING (encounter_num)
    )
)
SELECT
    model_name,
    area AS site,
    count(*) AS visits,
    count(*) FILTER (admitted = 1) AS positives,
    count(*) FILTER (admitted = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (admitted = 0 AND prediction = 1) AS false_positives,
    (sum(mid_rank * admitted) - positives * (positives + 1) / 2)
        / nullif(positives * (visits - positives), 0) AS auc,
    avg((probability - admitted) ** 2) AS brier
FROM ranked
GROUP BY model_name, area
