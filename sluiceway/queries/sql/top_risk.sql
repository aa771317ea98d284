SELECT batch_id,
    row_number() OVER (PARTITION BY batch_id ORDER BY churn_probability DESC, customer_id)::INTEGER
        AS risk_rank,
    customer_id, churn_probability, churn_prediction, model_version
FROM predictions
QUALIFY risk_rank <= 20
