-- uses: production_inputs AS to_score, model_scores
SELECT customer_id, churn_probability, churn_prediction, churn_label, batch_id,
    batch_id AS job_run_id, 'prod' AS environment, model_name, model_alias, model_version,
    model_run_id, 0 AS gold_version, decision_threshold
FROM model_scores
WHERE input_role = 'scoring'
