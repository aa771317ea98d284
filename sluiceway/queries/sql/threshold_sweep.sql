SELECT model_name, model_version, threshold_percent,
    count(*) FILTER (churn_probability >= threshold_percent / 100) AS flagged,
    count(*) FILTER (churn_probability >= threshold_percent / 100 AND churn_label = 1) AS tp,
    tp / greatest(flagged, 1) AS precision_rate,
    tp / greatest(sum(churn_label), 1) AS recall_rate,
    2 * tp / greatest(flagged + sum(churn_label), 1) AS f1
FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_percent FROM predictions)
WHERE churn_label IS NOT NULL
GROUP BY model_name, model_version, threshold_percent
