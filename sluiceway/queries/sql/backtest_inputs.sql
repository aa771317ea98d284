-- Every labelled scoring row, once for the production version and once for the staging version.
-- uses: resolve_alias
SELECT *, unnest((
    SELECT list({model_name: model_name, model_alias: model_alias, model_version: model_version})
    FROM resolve_alias
    WHERE model_name = 'lake.prod.churn_main' AND model_alias IN ('production', 'staging')
), recursive := true)
FROM gold_features
WHERE input_role = 'scoring' AND churn_label IS NOT NULL
