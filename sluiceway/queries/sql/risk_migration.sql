SELECT batch_id, customer_id, environment, churn_prediction, churn_probability,
    lag(batch_id) OVER history AS previous_batch_id,
    lag(churn_probability) OVER history AS previous_probability,
    lag([model_name, model_version]) OVER history <> [model_name, model_version] AS model_changed
FROM predictions
WINDOW history AS (PARTITION BY environment, customer_id ORDER BY scored_ts, batch_id)
QUALIFY lag(churn_prediction) OVER history <> churn_prediction
