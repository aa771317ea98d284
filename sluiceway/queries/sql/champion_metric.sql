-- uses: resolve_alias
WITH models AS (
    SELECT model_name FROM model_versions UNION SELECT model_name FROM alias_events
), production AS (
    SELECT model_name, model_version FROM resolve_alias WHERE model_alias = 'production'
)
SELECT model_name, model_version AS production_version, test_roc_auc AS champion_roc_auc,
    CASE
        WHEN model_version IS NULL THEN 'no_champion'
        WHEN registered_ts IS NULL THEN 'no_record'
        ELSE 'found'
    END AS champion_state
FROM models
LEFT JOIN production USING (model_name)
LEFT JOIN model_metrics USING (model_name, model_version)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY registered_ts DESC) = 1
