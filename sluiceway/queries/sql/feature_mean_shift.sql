-- uses: feature_values, complete_profiles
WITH shifts AS (
    SELECT batch_id, model_name, model_version, feature, avg(amount) AS current_mean,
        training_mean,
        if(training_stddev > 0, abs(current_mean - training_mean) / training_stddev, 0)
            AS mean_shift
    FROM predictions
    JOIN feature_values USING (batch_id, customer_id)
    JOIN complete_profiles USING (model_name, model_version, feature)
    GROUP BY batch_id, model_name, model_version, feature, training_mean, training_stddev
)
SELECT *,
    row_number() OVER (
        PARTITION BY batch_id, model_name, model_version ORDER BY mean_shift DESC, feature
    ) = 1 AS is_worst
FROM shifts
