-- uses: deferred_checks AS to_rank, ranking_areas, score_batch AS predictions, feature_mean_shift
WITH checks AS (
    SELECT cohort, batch_id, check_no, model_version, gold_version,
        count(*) AS scored_rows,
        count(*) - count(churn_label) AS unlabelled_rows,
        avg((churn_prediction = churn_label)::INTEGER) AS accuracy,
        2 * sum(churn_prediction * churn_label) / greatest(sum(churn_prediction + churn_label), 1)
            AS f1,
        avg(churn_prediction) AS positive_rate
    FROM to_rank
    GROUP BY ALL
), readings AS (
    SELECT cohort, accuracy, f1, roc_auc, pr_auc AS average_precision, positive_rate,
        feature AS worst_feature, mean_shift AS max_shift,
        accuracy >= 0.7 AND f1 >= 0.55 AND roc_auc >= 0.7 AND pr_auc >= 0.5 AND mean_shift <= 1
            AS passed
    FROM checks
    JOIN feature_mean_shift USING (batch_id)
    JOIN ranking_areas USING (cohort)
    WHERE is_worst AND unlabelled_rows = 0
)
SELECT batch_id, check_no,
    CASE
        WHEN batch_id NOT IN (SELECT batch_id FROM feature_mean_shift) THEN 'bad_profile'
        WHEN unlabelled_rows > 0 THEN 'waiting'
        WHEN passed THEN 'passed'
        ELSE 'breached'
    END AS status,
    scored_rows, unlabelled_rows, model_version, gold_version, readings.* EXCLUDE (cohort, passed)
FROM checks
LEFT JOIN readings USING (cohort)
