-- uses: horizon_labels AS to_rank, ranking_areas
SELECT batch_id, horizon_days, count(*) AS scored_rows, count(churn_label) AS labelled_rows,
    avg((churn_prediction = churn_label)::INTEGER) AS accuracy, roc_auc
FROM to_rank
LEFT JOIN ranking_areas USING (cohort)
GROUP BY ALL
