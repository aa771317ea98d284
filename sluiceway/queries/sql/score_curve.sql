SELECT DISTINCT model_name, model_version, churn_probability,
    sum(churn_label) OVER falling::BIGINT AS tp,
    sum(1 - churn_label) OVER falling::BIGINT AS fp,
    tp / (tp + fp) AS precision_rate,
    tp / nullif(sum(churn_label) OVER scored, 0) AS recall_rate,
    fp / nullif(sum(1 - churn_label) OVER scored, 0) AS false_positive_rate
FROM predictions
WHERE churn_label IS NOT NULL
WINDOW scored AS (PARTITION BY model_name, model_version),
    falling AS (scored ORDER BY churn_probability DESC)
