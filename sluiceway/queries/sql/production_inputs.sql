-- Every stored feature row, addressed to the production version.
-- uses: production_version
FROM (SELECT *, 'production' AS model_alias FROM gold_features)
JOIN production_version USING (model_alias)
