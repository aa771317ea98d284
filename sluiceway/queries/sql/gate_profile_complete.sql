-- uses: feature_names
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, model_version, feature) AS copies
    FROM training_profiles
    LEFT JOIN feature_names USING (feature)
)
SELECT model_name, model_version,
    count(feature) AS profile_rows,
    11 - count(DISTINCT place) AS missing_features,
    count(DISTINCT place) FILTER (copies > 1) AS repeated_features,
    count(DISTINCT feature) FILTER (place IS NULL) AS unknown_features,
    profile_rows = 11 AND missing_features = 0 AS passed
FROM model_versions
LEFT JOIN entries USING (model_name, model_version)
GROUP BY model_name, model_version
