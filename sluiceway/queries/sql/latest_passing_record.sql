SELECT environment, model_name, model_version, model_run_id, training_batch_id, test_roc_auc,
    registered_ts, registered_ts < max(registered_ts) OVER checks AS failed_since
FROM model_metrics
WINDOW checks AS (PARTITION BY environment, model_name, model_version)
QUALIFY gate_passed
    AND row_number() OVER (checks ORDER BY gate_passed DESC, registered_ts DESC) = 1
