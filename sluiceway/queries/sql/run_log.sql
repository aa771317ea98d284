-- uses: evaluate_holdout
WITH parameters AS (
    SELECT model_name, training_batch_id, candidate_no, unnest(map_entries(map_concat(
        MAP {'decision_threshold': 0.5::DOUBLE, 'feature_count': 11, 'random_state': 42},
        CASE candidate_no
            WHEN 1 THEN MAP {'C': 1::DOUBLE, 'max_iter': 1000, 'scaled': 1}
            WHEN 2 THEN MAP {'n_estimators': 200::DOUBLE, 'max_depth': 3, 'learning_rate': 0.1}
        END
    ))) AS entry
    FROM evaluate_holdout
    WHERE split_name = 'validation'
)
SELECT model_name, training_batch_id, candidate_no, 'param' AS entry_kind, entry.key AS entry_name,
    entry.value AS number_value, NULL::VARCHAR AS text_value
FROM parameters
UNION ALL
SELECT model_name, training_batch_id, candidate_no, 'metric',
    split_name || unnest(['_roc_auc', '_average_precision', '_f1']),
    unnest([roc_auc, average_precision, f1]), NULL
FROM evaluate_holdout
UNION ALL
SELECT model_name, training_batch_id, candidate_no, 'tag', 'model_selection_metric', NULL,
    'validation_roc_auc'
FROM evaluate_holdout
WHERE split_name = 'validation'
