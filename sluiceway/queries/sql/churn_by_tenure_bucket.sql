SELECT batch_id, tenure_bucket, count(*) AS row_count, count(churn_label) AS labelled_rows,
    count(*) FILTER (churn_label = 1) AS churners, avg(churn_label) AS churn_rate
FROM gold_features
GROUP BY ALL
