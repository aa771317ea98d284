-- The features of the waiting scoring runs, addressed to the version that their environment uses.
-- uses: daily_bronze AS bronze_customers, gold_build, resolve_alias
SELECT gold_build.*, input_role, model_name, model_alias, model_version, 0 AS gold_version
FROM gold_build
JOIN (SELECT DISTINCT batch_id, environment, input_role FROM landed_lines) USING (batch_id)
JOIN resolve_alias ON model_name = 'lake.' || environment || '.churn_main'
    AND model_alias = if(environment = 'prod', 'production', 'staging')
