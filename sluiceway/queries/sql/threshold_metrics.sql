SELECT batch_id,
    count(*) AS row_count,
    count(*) FILTER (churn_prediction = 1 AND churn_label = 1) AS tp,
    count(*) FILTER (churn_prediction = 1 AND churn_label = 0) AS fp,
    count(*) FILTER (churn_prediction = 0 AND churn_label = 1) AS fn,
    count(*) FILTER (churn_prediction = 0 AND churn_label = 0) AS tn,
    (tp + tn) / row_count AS accuracy,
    (tp + fp) / row_count AS positive_rate,
    tp / greatest(tp + fp, 1) AS precision_rate,
    tp / greatest(tp + fn, 1) AS recall_rate,
    2 * precision_rate * recall_rate / greatest(precision_rate + recall_rate, 1e-12) AS f1
FROM predictions
WHERE churn_label IS NOT NULL
GROUP BY batch_id
