-- uses: usable_outcomes
SELECT outcome_id, batch_id, customer_id, churn_probability, churn_prediction,
    outcome.churn_label, churn_prediction = outcome.churn_label AS correct
FROM usable_outcomes AS outcome
JOIN predictions USING (batch_id, customer_id)
WHERE sent_ts BETWEEN scored_ts AND scored_ts + INTERVAL 45 DAYS
