WITH texts AS (
    SELECT 0 AS comparison, variable, split = 'train' AS is_first, cell
    FROM {{temporal_split}} UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{CATEGORIES}}))
)
SELECT variable, cell AS level_text, n1 AS train_n, n2 AS test_n, smd AS level_smd FROM {{compared_levels}}
