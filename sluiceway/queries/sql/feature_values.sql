-- One row per stored feature row and feature.
-- uses: feature_names, feature_vectors
SELECT batch_id, customer_id, input_role, tenure_bucket, churn_label, ingest_ts,
    unnest((SELECT list(feature ORDER BY place) FROM feature_names)) AS feature,
    unnest(inputs) AS amount
FROM feature_vectors
