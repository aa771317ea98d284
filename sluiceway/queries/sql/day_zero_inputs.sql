-- The features of raw batches that may lack labels, addressed to the production version.
-- uses: day_zero_features, production_version
FROM (SELECT *, 'production' AS model_alias FROM day_zero_features)
JOIN production_version USING (model_alias)
