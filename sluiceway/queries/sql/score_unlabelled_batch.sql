-- uses: day_zero_inputs AS to_score, model_scores
SELECT batch_id, customer_id, churn_probability, churn_prediction, churn_label, model_version
FROM model_scores
