-- uses: daily_inputs AS to_score, daily_inputs AS gold_features, model_scores AS predictions
-- uses: monitor_batch, stage_counts_after_restart
WITH ingested AS (
    SELECT batch_id, sum(data_rows)::BIGINT AS bronze_rows FROM taken_files GROUP BY ALL
), scored AS (
    SELECT batch_id, model_version, count(*) AS scored_rows FROM predictions GROUP BY ALL
), monitored AS (
    SELECT batch_id, bool_and(passed) AS passed,
        max(metric_value) FILTER (metric = 'accuracy') AS accuracy,
        max(metric_value) FILTER (metric = 'f1') AS f1,
        max(metric_value) FILTER (metric = 'roc_auc') AS roc_auc,
        max(metric_value) FILTER (metric = 'average_precision') AS average_precision,
        max(metric_value) FILTER (threshold_type = 'observed') AS positive_rate,
        max(split_part(metric, ':', 2)) AS worst_feature,
        max(metric_value) FILTER (threshold_type = 'maximum') AS max_shift
    FROM monitor_batch
    GROUP BY batch_id
)
SELECT batch_id, environment,
    CASE
        WHEN batch_id NOT IN (SELECT batch_id FROM file_manifest WHERE ledger_state <> 'seen')
        THEN 'no_new_files'
        WHEN ingested.bronze_rows IS NULL THEN 'header_mismatch'
        WHEN silver_rows IS NULL THEN 'silver_rejected'
        WHEN gold_rows IS NULL THEN 'gold_rejected'
        WHEN scored_rows IS NULL THEN 'no_model'
        WHEN passed IS NULL THEN 'bad_profile'
        WHEN passed THEN 'passed'
        ELSE 'breached'
    END AS status,
    ingested.bronze_rows, scored_rows, model_version, monitored.* EXCLUDE (batch_id, passed)
FROM (SELECT DISTINCT batch_id, environment FROM landed_lines WHERE input_role = 'scoring')
LEFT JOIN ingested USING (batch_id)
LEFT JOIN stage_counts_after_restart USING (batch_id)
LEFT JOIN scored USING (batch_id)
LEFT JOIN monitored USING (batch_id)
