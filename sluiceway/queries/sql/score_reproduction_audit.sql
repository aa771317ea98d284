-- uses: recorded_inputs AS to_score, model_scores
SELECT batch_id,
    CASE
        WHEN created_ts IS NULL THEN 'no_model'
        WHEN again.churn_probability IS NULL THEN 'no_features'
        WHEN abs(again.churn_probability - kept.churn_probability) > 1e-9 THEN 'score_differs'
        WHEN (kept.churn_prediction = 1) <> (kept.churn_probability >= kept.decision_threshold)
        THEN 'decision_differs'
        ELSE 'reproduced'
    END AS finding,
    count(*) AS row_count,
    min(customer_id) AS first_customer_id
FROM predictions AS kept
LEFT JOIN model_versions USING (model_name, model_version)
LEFT JOIN model_scores AS again USING (batch_id, customer_id)
GROUP BY ALL
