-- uses: feature_values
SELECT feature, avg(amount) AS training_mean,
    if(min(amount) = max(amount), 0, stddev_pop(amount)) AS training_stddev,
    count(*) AS training_rows
FROM feature_values
WHERE input_role = 'training' AND churn_label IS NOT NULL
GROUP BY feature
