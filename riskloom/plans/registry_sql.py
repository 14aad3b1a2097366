"""DuckDB reference SQL for the run log and model registry queries."""

COMPARE_TRAINING_RUNS = """
SELECT run_id, max(logged_at) AS last_logged_at,
    max(v) FILTER (entry_key = 'raw_data_rows') AS raw_data_rows,
    max(v) FILTER (entry_key = 'n_customers') AS n_customers,
    max(v) FILTER (entry_key = 'class_1_count') / nullif(max(v) FILTER (entry_key = 'class_0_count'), 0)
        AS class_imbalance_ratio,
    max(v) FILTER (entry_key = 'lr_roc_auc') AS lr_roc_auc,
    max(v) FILTER (entry_key = 'rf_roc_auc') AS rf_roc_auc,
    CASE WHEN rf_roc_auc > lr_roc_auc THEN 'random_forest'
        WHEN rf_roc_auc <= lr_roc_auc THEN 'logistic_regression' END AS best_model,
    CASE WHEN best_model IS NOT NULL THEN greatest(lr_roc_auc, rf_roc_auc) END AS best_roc_auc
FROM (
    SELECT *, if(isnan(entry_value), NULL, entry_value) AS v FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
) GROUP BY run_id
"""

PROMOTE_BEST_MODELS = f"""
WITH pending AS (
    FROM ({COMPARE_TRAINING_RUNS}) ANTI JOIN saved_models USING (run_id) WHERE best_model IS NOT NULL
)
SELECT model_name, model_version, run_id,
    CASE WHEN stage = 'Production' AND model_name IN (SELECT best_model FROM pending) THEN 'Archived'
        ELSE stage END AS stage,
    NULL::DOUBLE AS auc_score
FROM saved_models
UNION ALL
SELECT best_model,
    ((SELECT coalesce(max(model_version), 0) FROM saved_models WHERE model_name = best_model)
        + row_number() OVER arrival)::INT,
    run_id,
    CASE WHEN lead(run_id) OVER arrival IS NULL THEN 'Production' ELSE 'Archived' END,
    round_even(best_roc_auc, 4)
FROM pending WINDOW arrival AS (PARTITION BY best_model ORDER BY last_logged_at, run_id)
"""

RESOLVE_SERVING_MODELS = """
SELECT model_name,
    CASE stage WHEN 'Production' THEN 'production' WHEN 'None' THEN 'unstaged' ELSE 'local' END AS chosen_from,
    model_version, model_id
FROM (SELECT DISTINCT model_name FROM saved_models) LEFT JOIN (
    FROM saved_models WHERE stage IN ('Production', 'None')
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY stage DESC, model_version DESC) = 1
) USING (model_name)
"""

FOREST_FEATURE_IMPORTANCE = """
WITH nodes AS (
    SELECT *, 2 * positives * (samples - positives) / samples AS impurity FROM (
        SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM forest_trees
    )
),
splits AS (
    SELECT parent.model_id, parent.tree_id, parent.feature, parent.impurity - l.impurity - r.impurity AS decrease
    FROM nodes AS parent
    JOIN nodes AS l ON l.tree_id = parent.tree_id AND l.node = parent.left_child
    JOIN nodes AS r ON r.tree_id = parent.tree_id AND r.node = parent.right_child
),
trees AS (
    SELECT tree_id, sum(decrease) AS total, count(*) OVER (PARTITION BY model_id) AS tree_count
    FROM splits GROUP BY model_id, tree_id HAVING total > 1e-9
)
SELECT model_version, feature, coalesce(share, 0) AS importance,
    (row_number() OVER (PARTITION BY model_version ORDER BY coalesce(share, 0) DESC, feature))::INT AS rank_no
FROM (
    SELECT model_id, model_version, unnest([t.feature FOR t IN terms]) AS feature
    FROM saved_models WHERE model_name = 'random_forest'
) LEFT JOIN (
    SELECT model_id, feature, sum(decrease / total / tree_count) AS share
    FROM splits JOIN trees USING (tree_id) GROUP BY ALL
) USING (model_id, feature)
"""
