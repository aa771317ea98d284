-- uses: usable_outcomes
SELECT DISTINCT ON (batch_id, customer_id)
    batch_id, customer_id, churn_label, outcome_id, observed_ts
FROM usable_outcomes
ORDER BY observed_ts DESC, outcome_id DESC
