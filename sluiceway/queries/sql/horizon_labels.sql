-- Each prediction made without a label, with the label that was known at each horizon.
-- uses: usable_outcomes
SELECT batch_id, horizon_days, churn_probability, churn_prediction,
    [batch_id, horizon_days::VARCHAR] AS cohort,
    (
        SELECT outcome.churn_label
        FROM usable_outcomes AS outcome
        WHERE outcome.batch_id = score.batch_id AND outcome.customer_id = score.customer_id
            AND sent_ts <= scored_ts + to_days(horizon_days)
        ORDER BY observed_ts DESC, outcome_id DESC
        LIMIT 1
    ) AS churn_label
FROM (
    SELECT *, unnest([21, 30, 60]) AS horizon_days FROM predictions WHERE churn_label IS NULL
) AS score
