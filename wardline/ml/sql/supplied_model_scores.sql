-- Every visit walked down every supplied tree.
-- uses: enc_vitals
WITH RECURSIVE visit AS (
    SELECT encounter_num, MAP {
            'atemfrequenz': atemfrequenz, 'saettigung': saettigung,
            'blutdruck_sys': blutdruck_sys, 'herzfrequenz': herzfrequenz,
            'kerntemperatur': kerntemperatur, 'schmerzskala': schmerzskala
        }::MAP(VARCHAR, DOUBLE) AS vital
    FROM enc_vitals
), walk(encounter_num, node_id) AS (
    SELECT encounter_num, node_id
    FROM visit, model_nodes n
    WHERE NOT EXISTS (FROM model_nodes parent WHERE n.node_id IN (parent.left_id, parent.right_id))
    UNION ALL
    SELECT encounter_num, if(
        vital[feature] <= threshold OR vital[feature] IS NULL AND missing_left, left_id, right_id)
    FROM walk JOIN model_nodes USING (node_id) JOIN visit USING (encounter_num)
    WHERE leaf_value IS NULL
)
SELECT
    encounter_num,
    model_name,
    1 / (1 + exp(-coalesce(sum(leaf_value), 0))) AS probability,
    (coalesce(sum(leaf_value), 0) > 0)::INTEGER AS prediction
FROM walk JOIN model_nodes USING (node_id)
GROUP BY encounter_num, model_name
