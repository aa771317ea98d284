-- Predictions with their Gold label, in one cohort per model version and senior flag.
SELECT model_name, model_version, senior_citizen, churn_probability, churn_prediction,
    gold.churn_label, [model_name, model_version, senior_citizen::VARCHAR] AS cohort
FROM predictions
JOIN gold_features AS gold USING (batch_id, customer_id)
WHERE gold.churn_label IS NOT NULL
