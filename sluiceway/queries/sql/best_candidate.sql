-- uses: candidate_measures
SELECT model_name, training_batch_id, count(*) AS candidate_count,
    first(candidate_no ORDER BY roc_auc DESC NULLS LAST, candidate_no) AS winner_no,
    max(roc_auc) AS validation_roc_auc,
    list(roc_auc ORDER BY roc_auc DESC NULLS LAST)[2] AS runner_up_roc_auc
FROM candidate_measures
WHERE split_name = 'validation'
GROUP BY ALL
