-- uses: monitored_rows AS to_rank, ranking_areas, feature_mean_shift
WITH batches AS (
    SELECT batch_id, job_run_id, model_name, model_alias, model_version, model_run_id,
        gold_version, decision_threshold,
        count(*) AS scored_rows,
        avg((churn_prediction = churn_label)::INTEGER) AS accuracy,
        2 * sum(churn_prediction * churn_label) / greatest(sum(churn_prediction + churn_label), 1)
            AS f1,
        avg(churn_prediction) AS positive_rate
    FROM to_rank
    GROUP BY ALL
), readings AS (
    SELECT batches.*,
        unnest(['accuracy', 'f1', 'roc_auc', 'average_precision', 'prediction_positive_rate',
            'max_feature_mean_shift:' || feature]) AS metric,
        unnest([accuracy, f1, roc_auc, pr_auc, positive_rate, mean_shift]) AS metric_value,
        unnest([0.70, 0.55, 0.70, 0.50, 0, 1]::DOUBLE[]) AS threshold,
        unnest(['minimum', 'minimum', 'minimum', 'minimum', 'observed', 'maximum'])
            AS threshold_type
    FROM batches
    JOIN feature_mean_shift USING (batch_id)
    JOIN ranking_areas ON cohort = batch_id
    WHERE is_worst
)
SELECT batch_id, metric, metric_value, threshold, threshold_type,
    if(threshold_type = 'maximum', metric_value <= threshold, metric_value >= threshold) IS TRUE
        AS passed,
    scored_rows, job_run_id, model_name, model_alias, model_version, model_run_id, gold_version,
    decision_threshold
FROM readings
