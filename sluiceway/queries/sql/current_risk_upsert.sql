SELECT DISTINCT ON (environment, customer_id)
    environment, customer_id, batch_id, churn_probability, churn_prediction, model_name,
    model_version, scored_ts
FROM predictions
ORDER BY scored_ts DESC, batch_id DESC
