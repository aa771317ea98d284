-- uses: production_inputs AS to_score, model_scores
SELECT batch_id, customer_id, churn_probability, churn_prediction, model_version, model_run_id,
    decision_threshold
FROM model_scores
