-- uses: stream_outcome_upsert
SELECT batch_id, customer_id, coalesce(latest.churn_label, gold.churn_label) AS churn_label,
    CASE
        WHEN gold.churn_label IS NULL AND latest.churn_label IS NOT NULL THEN 'filled'
        WHEN gold.churn_label <> latest.churn_label THEN 'corrected'
        ELSE 'unchanged'
    END AS label_change
FROM gold_features AS gold
LEFT JOIN stream_outcome_upsert AS latest USING (batch_id, customer_id)
