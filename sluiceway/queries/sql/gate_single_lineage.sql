SELECT batch_id,
    count(*) AS row_count,
    count(DISTINCT (job_run_id, model_name, model_alias, model_version, model_run_id, gold_version,
        decision_threshold)) AS lineage_count,
    concat_ws(
        ',',
        if(count(DISTINCT job_run_id) > 1, 'job_run_id', NULL),
        if(count(DISTINCT model_name) > 1, 'model_name', NULL),
        if(count(DISTINCT model_alias) > 1, 'model_alias', NULL),
        if(count(DISTINCT model_version) > 1, 'model_version', NULL),
        if(count(DISTINCT model_run_id) > 1, 'model_run_id', NULL),
        if(count(DISTINCT gold_version) > 1, 'gold_version', NULL),
        if(count(DISTINCT decision_threshold) > 1, 'decision_threshold', NULL)
    ) AS mixed_columns,
    lineage_count = 1 AS passed
FROM predictions
GROUP BY batch_id
