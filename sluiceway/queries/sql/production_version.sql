-- The version that production names for the main model of prod.
-- uses: resolve_alias
SELECT model_name, model_alias, model_version
FROM resolve_alias
WHERE model_name = 'lake.prod.churn_main' AND model_alias = 'production'
