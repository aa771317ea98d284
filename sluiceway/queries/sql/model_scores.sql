-- The rows of to_score whose model version is registered, with that version's probability.
-- uses: feature_names
WITH RECURSIVE nodes AS (
    SELECT *, dense_rank() OVER (ORDER BY model_run_id, tree_no) AS tree_id
    FROM (SELECT model_run_id, unnest(tree_nodes, recursive := true) FROM model_versions)
    LEFT JOIN feature_names USING (feature)
), numbered AS MATERIALIZED (
    SELECT to_score.*, model_run_id, row_number() OVER () AS row_no,
        [senior_citizen, tenure, monthly_charges, total_charges, avg_monthly_spend, spend_delta,
            is_month_to_month, is_fiber, is_echeck, has_tech_support, is_paperless] AS inputs,
        intercept + list_dot_product(list_resize(weights, 11, 0), inputs) AS linear_part
    FROM to_score
    JOIN model_versions USING (model_name, model_version)
), walk AS (
    SELECT row_no, tree_id, node_no, place, cut, leaf
    FROM numbered
    JOIN nodes USING (model_run_id)
    WHERE node_no = 1
    UNION ALL
    SELECT row_no, nodes.tree_id, nodes.node_no, nodes.place, nodes.cut, nodes.leaf
    FROM walk
    LEFT JOIN numbered USING (row_no)
    JOIN nodes ON nodes.tree_id = walk.tree_id
        AND nodes.node_no = 2 * walk.node_no + (inputs[walk.place] > walk.cut)::INTEGER
    WHERE walk.leaf IS NULL
)
SELECT numbered.* EXCLUDE (row_no, inputs, linear_part),
    1 / (1 + exp(-(linear_part + coalesce(leaves, 0)))) AS churn_probability,
    (churn_probability >= 0.5)::INTEGER AS churn_prediction,
    0.5::DOUBLE AS decision_threshold
FROM numbered
LEFT JOIN (
    SELECT row_no, sum(leaf ORDER BY tree_id) AS leaves
    FROM walk WHERE leaf IS NOT NULL GROUP BY row_no
) USING (row_no)
