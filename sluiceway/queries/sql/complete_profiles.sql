-- The baselines of the versions that have each feature exactly once.
-- uses: feature_names
SELECT model_name, model_version, feature, training_mean, training_stddev
FROM training_profiles
LEFT JOIN feature_names USING (feature)
WINDOW own AS (PARTITION BY model_name, model_version)
QUALIFY count(*) OVER own = 11 AND count(DISTINCT place) OVER own = 11
