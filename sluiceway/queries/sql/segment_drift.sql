-- uses: feature_values
WITH baseline AS (
    SELECT tenure_bucket, feature, avg(amount) AS training_mean, stddev_pop(amount) AS deviation,
        min(amount) = max(amount) AS is_constant
    FROM feature_values
    WHERE input_role = 'training'
    GROUP BY ALL
), means AS (
    SELECT batch_id, tenure_bucket, feature, count(*) AS row_count, avg(amount) AS current_mean
    FROM feature_values
    WHERE input_role = 'scoring'
    GROUP BY ALL
)
SELECT means.*, training_mean,
    if(is_constant, 0, abs(current_mean - training_mean) / deviation) AS mean_shift
FROM means
LEFT JOIN baseline USING (tenure_bucket, feature)
