SELECT batch_id, customer_id, churn_probability,
    (churn_probability >= 0.35::DOUBLE)::INTEGER AS churn_prediction,
    predictions.churn_prediction AS previous_prediction,
    0.35::DOUBLE AS decision_threshold, model_version
FROM predictions
