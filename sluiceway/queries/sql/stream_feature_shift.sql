-- uses: feature_values, complete_profiles, production_version
SELECT date_trunc('week', ingest_ts)::DATE AS week_start, feature, count(*) AS row_count,
    avg(amount) AS current_mean,
    if(training_stddev > 0, abs(current_mean - training_mean) / training_stddev, 0) AS mean_shift,
    mean_shift <= 1 AS passed
FROM complete_profiles
JOIN production_version USING (model_name, model_version)
JOIN feature_values USING (feature)
WHERE input_role = 'scoring'
GROUP BY week_start, feature, training_mean, training_stddev
