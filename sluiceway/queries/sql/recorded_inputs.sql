-- The feature row of each prediction, addressed to the version that the prediction records.
SELECT gold_features.*, model_name, model_version
FROM predictions
JOIN gold_features USING (batch_id, customer_id)
