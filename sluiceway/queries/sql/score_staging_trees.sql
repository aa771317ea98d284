-- uses: staging_inputs AS to_score, model_scores
SELECT batch_id, customer_id, model_version, churn_probability FROM model_scores
