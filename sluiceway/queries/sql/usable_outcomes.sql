-- Each outcome that names a row and says Yes or No, once.
SELECT DISTINCT outcome_id, batch_id, customer_id, observed_ts, sent_ts,
    (lower(trim(churn, ' ')) = 'yes')::INTEGER AS churn_label
FROM churn_outcomes
WHERE batch_id IS NOT NULL AND customer_id IS NOT NULL AND lower(trim(churn, ' ')) IN ('yes', 'no')
