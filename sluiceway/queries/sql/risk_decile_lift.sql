WITH ranked AS (
    SELECT *,
        (10 * (row_number() OVER riskiest - 1) // count(*) OVER batch + 1)::INTEGER AS decile,
        sum(churn_label) OVER riskiest / nullif(sum(churn_label) OVER batch, 0) AS captured,
        nullif(avg(churn_label) OVER batch, 0) AS batch_rate
    FROM predictions
    WHERE churn_label IS NOT NULL
    WINDOW batch AS (PARTITION BY batch_id),
        riskiest AS (batch ORDER BY churn_probability DESC, customer_id)
)
SELECT batch_id, decile, count(*) AS row_count, sum(churn_label)::BIGINT AS churners,
    min(churn_probability) AS min_probability, avg(churn_label) / max(batch_rate) AS lift,
    max(captured) AS captured_share
FROM ranked
GROUP BY ALL
