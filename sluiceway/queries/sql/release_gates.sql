-- uses: best_candidate, evaluate_holdout, champion_metric
SELECT model_name, training_batch_id, winner_no,
    roc_auc AS test_roc_auc, average_precision AS test_average_precision, f1 AS test_f1,
    champion_roc_auc,
    (roc_auc >= 0.75) IS TRUE AS minimum_roc_auc,
    (average_precision >= 0.55) IS TRUE AS minimum_average_precision,
    (f1 >= 0.55) IS TRUE AS minimum_f1,
    champion_roc_auc IS NULL OR (roc_auc >= champion_roc_auc - 0.01) IS TRUE
        AS champion_non_regression,
    minimum_roc_auc AND minimum_average_precision AND minimum_f1 AND champion_non_regression
        AS gate_passed
FROM best_candidate
LEFT JOIN (FROM evaluate_holdout WHERE split_name = 'test') USING (model_name, training_batch_id)
LEFT JOIN champion_metric USING (model_name)
