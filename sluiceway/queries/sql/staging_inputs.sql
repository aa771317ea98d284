-- Every stored feature row, addressed to the version that dev has in staging.
-- uses: resolve_alias
FROM (SELECT *, 'lake.dev.churn_main' AS model_name FROM gold_features)
JOIN (SELECT model_name, model_version FROM resolve_alias WHERE model_alias = 'staging')
    USING (model_name)
