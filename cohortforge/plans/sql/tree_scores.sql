-- Reads a table "inputs" (id and the predictors) and walks each row through the trees of the current model.
WITH RECURSIVE model AS (
    SELECT * FROM risk_models ORDER BY trained_at DESC, model_id DESC LIMIT 1
), all_nodes AS (
    SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
    FROM model_trees JOIN model USING (model_id)
), cells AS MATERIALIZED (
    FROM (
        SELECT id, COLUMNS({{[PREDICTORS]}})::VARCHAR, (COLUMNS({{[PREDICTORS]}}) IS NULL)::INT::VARCHAR AS "\0_missing",
               (age * admission_nihss)::VARCHAR AS age_x_nihss,
               (onset_to_puncture_min * admission_nihss)::VARCHAR AS onset_to_puncture_min_x_nihss,
               (age * onset_to_puncture_min)::VARCHAR AS age_x_onset_to_puncture_min
        FROM inputs
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN ({{FEATURES}}))
), walk (id, tree_id, place) AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_id) FROM all_nodes)), 0 FROM inputs
    UNION ALL
    SELECT walk.id, tree_id, if(
        CASE WHEN cell IS NULL THEN node.missing_left
             WHEN node.left_levels IS NOT NULL THEN list_contains(node.left_levels, cell)
             ELSE try_cast(cell AS DOUBLE) <= node.threshold END, node.left_pos, node.right_pos)
    FROM walk JOIN all_nodes USING (tree_id, place) JOIN cells ON cells.id = walk.id AND cells.feature = node.feature
)
SELECT id, model_id, base_score + total AS log_odds, 1 / (1 + exp(-log_odds)) AS raw, least(greatest(raw, 1e-15), 1 - 1e-15) AS q,
       1 / (1 + exp(-(coalesce(cal_a, 0) + coalesce(cal_b, 1) * ln(q / (1 - q))))) AS calibrated
FROM (SELECT id, model_id, sum(node.leaf_value) AS total FROM walk JOIN all_nodes USING (tree_id, place) GROUP BY ALL)
JOIN model USING (model_id)
