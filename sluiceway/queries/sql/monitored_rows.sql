-- Predictions with their Gold label, for the batches that have one lineage and every label.
-- uses: gate_single_lineage
SELECT predictions.* EXCLUDE (churn_label), gold.churn_label, batch_id AS cohort
FROM predictions
JOIN gold_features AS gold USING (batch_id, customer_id)
WHERE batch_id IN (SELECT batch_id FROM gate_single_lineage WHERE passed)
QUALIFY bool_and(gold.churn_label IS NOT NULL) OVER (PARTITION BY batch_id)
