SELECT model_name, model_version, least(floor(10 * churn_probability), 9)::INTEGER AS bin_no,
    count(*) AS row_count, avg(churn_probability) AS mean_probability,
    avg(churn_label) AS churn_rate, avg((churn_probability - churn_label) ** 2) AS brier_score
FROM predictions
WHERE churn_label IS NOT NULL
GROUP BY ALL
